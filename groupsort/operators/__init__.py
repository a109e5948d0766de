"""Ingest, validation, ordering and grouping steps, each DataFrame to DataFrame."""
