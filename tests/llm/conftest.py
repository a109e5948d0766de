"""Small tables for the text operators."""

from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    """Builds a documents table from ``(doc_id, text)`` rows."""
    def build(rows):
        return spark.createDataFrame(rows, "doc_id long, text string")
    return build
