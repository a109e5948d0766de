"""Incremental and continuous versions of the ordered-grouping jobs."""
