"""Selecting rows by a condition computed from parsed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, ok: Column, *columns: Column | str) -> DataFrame:
    """The rows of ``df`` where ``ok`` holds, projected to ``columns``.

    Written as a generator over a one-element array (empty when ``ok`` fails)
    rather than a filter: a filter would be pushed below the projection that
    tokenizes each line, and evaluate the tokenizer again for every reference.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return df.select(F.inline(F.when(ok, F.array(F.struct(*cols)))))


def emit_checked(df: DataFrame, ok: Column, error: Column, *columns: Column | str) -> DataFrame:
    """One row of ``columns`` per row of ``df``; a row where ``ok`` fails raises ``error``.

    A generator cannot be pruned away, since the number of rows depends on
    evaluating it, so the check runs even when a later step reads no column
    at all (a bare ``count()``), and it stays in the same step as the parsing
    it tests.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return df.select(F.inline(F.when(ok, F.array(F.struct(*cols))).otherwise(error)))
