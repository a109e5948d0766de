"""Turn raw landed lines into typed records.

Each ingest keeps one row per non-blank input line and fails the whole job on
the first malformed line, quoting its id and text.  The rows come out of a
generator that raises on a failed check (see
:func:`groupsort.operators.selection.emit_checked`): the check can be pruned
neither when a later step reads only some columns nor under a bare count,
and Catalyst cannot push it below the tokenizer as it would a filter, which
would run the tokenizer again inside the filter.  The error text is only
built for a failing row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groupsort.functions.parsing import has_token, month_part, strict_int, tab_fields, tokens
from groupsort.operators.selection import emit_checked, keep_where


def line_reference(df: DataFrame) -> Column:
    """How an error message names a line: its id (else its file) and its text."""
    if "line_id" in df.columns:
        where = F.col("line_id").cast("string")
    elif "path" in df.columns:
        where = F.col("path")
    else:
        where = F.lit("?")
    return F.format_string("line %s: %s", where, F.col("line"))


def malformed(df: DataFrame, what: str) -> Column:
    """The error raised for a malformed line of ``df``, naming the line."""
    return F.raise_error(F.concat(F.lit(f"{what}: malformed "), line_reference(df)))


def _ref_columns(df: DataFrame) -> list[str]:
    """Columns that identify a line in error messages, carried until the check."""
    if "line_id" in df.columns:
        return ["line_id"]
    return ["path"] if "path" in df.columns else []


def _id_columns(df: DataFrame) -> list[str]:
    return ["line_id"] if "line_id" in df.columns else []


def filter_blank_lines(lines: DataFrame) -> DataFrame:
    """Keep the lines holding at least one token, unchanged."""
    return lines.where(has_token("line"))


def _first_two_tokens(lines: DataFrame) -> DataFrame:
    """Non-blank lines with their first two tokens (the second may be NULL).

    The blank test is a cheap character search; the full tokenizer then runs
    once per remaining line.
    """
    refs = _ref_columns(lines)
    toks = lines.where(has_token("line")).select(*refs, "line", tokens("line").alias("tokens"))
    return toks.select(
        *refs, "line",
        F.get(F.col("tokens"), 0).alias("key_token"),
        F.get(F.col("tokens"), 1).alias("value_token"),
    )


def ingest_int_pairs(lines: DataFrame) -> DataFrame:
    """Parse ``key [value [ignored...]]`` lines into ``(key INT, value INT)``.

    Blank lines give nothing, a missing value is 0, later tokens are ignored.
    A key or value that is not a strict 32-bit integer fails the job.
    """
    toks = _first_two_tokens(lines)
    parsed = toks.select(
        *_ref_columns(toks), "line",
        strict_int("key_token").alias("key"),
        strict_int(F.coalesce(F.col("value_token"), F.lit("0"))).alias("value"),
    )
    ok = F.col("key").isNotNull() & F.col("value").isNotNull()
    error = malformed(parsed, "integer-pair ingest")
    return emit_checked(parsed, ok, error, *_id_columns(lines), "key", "value")


def ingest_string_pairs(lines: DataFrame) -> DataFrame:
    """Parse lines into ``(key STRING, value INT)`` with the key kept verbatim.

    As the integer ingest, but the first token is never checked or normalized:
    ``09`` and ``9``, ``b`` and ``B``, ``null`` and ``\\N`` are ordinary keys.
    """
    toks = _first_two_tokens(lines)
    parsed = toks.select(
        *_ref_columns(toks), "line",
        F.col("key_token").alias("key"),
        strict_int(F.coalesce(F.col("value_token"), F.lit("0"))).alias("value"),
    )
    error = malformed(parsed, "string-pair ingest")
    return emit_checked(parsed, F.col("value").isNotNull(), error, *_id_columns(lines), "key", "value")


def temperature_fields(line: Column | str = "line") -> tuple[Column, Column, Column]:
    """Parsed year, month and temperature of a ``year TAB month[,rest] TAB temp`` line.

    Each is NULL when the part is missing or not a strict integer.
    """
    fields = tab_fields(line)
    return (
        strict_int(F.get(fields, 0)),
        strict_int(month_part(F.get(fields, 1))),
        strict_int(F.get(fields, 2)),
    )


def ingest_temperatures(lines: DataFrame) -> DataFrame:
    """Parse readings into ``(year INT, month INT, temp INT)``.

    There are no defaults and no calendar check: a blank or short line, an
    empty or padded field, or any other malformed part fails the job, while
    month 13 stays month 13.
    """
    fields = lines.select(*_ref_columns(lines), "line", tab_fields("line").alias("fields"))
    parsed = fields.select(
        *_ref_columns(lines), "line",
        strict_int(F.get(F.col("fields"), 0)).alias("year"),
        strict_int(month_part(F.get(F.col("fields"), 1))).alias("month"),
        strict_int(F.get(F.col("fields"), 2)).alias("temp"),
    )
    ok = F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("temp").isNotNull()
    error = malformed(parsed, "temperature ingest")
    return emit_checked(parsed, ok, error, *_id_columns(lines), "year", "month", "temp")


def fill_missing_values(lines: DataFrame) -> DataFrame:
    """The key-only lines, as ``(key STRING, value INT)`` records with value 0.

    The string job counts a line that holds exactly one token with value 0.
    Lines with no token or with two or more tokens give no row: a second
    token is never replaced, even when it is malformed.
    """
    ids = _id_columns(lines)
    toks = lines.where(has_token("line")).select(*ids, tokens("line").alias("tokens"))
    return keep_where(
        toks, F.size("tokens") == 1,
        *ids, F.get(F.col("tokens"), 0).alias("key"), F.lit(0).cast("int").alias("value"),
    )
