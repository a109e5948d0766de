"""Checking landed lines against their job's parsing rules without failing.

The inbox mixes lines of all three jobs.  Here a malformed line is data, not
an error: it is flagged, counted or quarantined while the valid lines go on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groupsort.functions.formatting import year_month_label
from groupsort.functions.parsing import strict_int, tokens
from groupsort.operators.ingest import temperature_fields
from groupsort.operators.selection import keep_where

# Job names used in the inbox's routing column.
INT_JOB = "int"
STRING_JOB = "string"
TEMP_JOB = "temp"
JOBS = (INT_JOB, STRING_JOB, TEMP_JOB)


def int_line_ok() -> Column:
    """An integer-pair line: blank, or token 1 and token 2 (if any) strict integers.

    Reads the columns added by :func:`with_parsed_parts`.
    """
    return (F.col("_ntok") == 0) | (
        F.col("_int1").isNotNull() & (F.col("_tok2").isNull() | F.col("_int2").isNotNull())
    )


def string_line_ok() -> Column:
    """A string-key line: blank, or token 2 (if any) a strict integer."""
    return (F.col("_ntok") == 0) | F.col("_tok2").isNull() | F.col("_int2").isNotNull()


def temp_line_ok() -> Column:
    """A reading: tab fields year, month (to its first comma) and temp all strict integers."""
    return F.col("_year").isNotNull() & F.col("_month").isNotNull() & F.col("_temp").isNotNull()


def with_parsed_parts(lines: DataFrame) -> DataFrame:
    """Add the token and field parts every job's rules look at, each parsed once.

    ``_ntok`` counts tokens, ``_tok1``/``_tok2`` are the first two tokens and
    ``_int1``/``_int2`` their strict integers (NULL when absent or malformed);
    ``_year``, ``_month`` and ``_temp`` are the parsed tab fields.  Later
    rules and records only read these columns, so no expression is parsed
    twice.
    """
    year, month, temp = temperature_fields("line")
    split = lines.select("*", tokens("line").alias("_tokens"))
    parts = split.select(
        *lines.columns,
        F.size("_tokens").alias("_ntok"),
        F.get(F.col("_tokens"), 0).alias("_tok1"),
        F.get(F.col("_tokens"), 1).alias("_tok2"),
        year.alias("_year"), month.alias("_month"), temp.alias("_temp"),
    )
    return parts.select(
        "*", strict_int("_tok1").alias("_int1"), strict_int("_tok2").alias("_int2")
    )


def valid_for_job(job: Column | str = "job") -> Column:
    """Whether a line (with :func:`with_parsed_parts`) passes its job's rules.

    Lines with no job or an unknown job are invalid.  Blank 'int' and
    'string' lines are valid (they give no record); a blank 'temp' line is not.
    """
    j = F.col(job) if isinstance(job, str) else job
    return F.coalesce(
        F.when(j == INT_JOB, int_line_ok())
        .when(j == STRING_JOB, string_line_ok())
        .when(j == TEMP_JOB, temp_line_ok()),
        F.lit(False),
    )


def checked_lines(inbox: DataFrame) -> DataFrame:
    """The landed rows with their parsed parts and a ``valid`` flag; redelivered copies stay."""
    return with_parsed_parts(inbox).withColumn("valid", valid_for_job())


def rejected_lines(checked: DataFrame) -> DataFrame:
    """The landed rows that their job would reject, unchanged; copies stay."""
    return keep_where(checked, ~F.col("valid"), "line_id", "job", "path", "line", "received_at")


def earliest_copies(rows: DataFrame) -> DataFrame:
    """One row per landed line, with ``first_received_at`` the earliest arrival of its copies.

    Copies hold the same job, path and line.  Whole lines are shuffled here, so
    this is for the few rejected ones.
    """
    return rows.groupBy("line_id", "job", "path", "line").agg(F.min("received_at").alias("first_received_at"))


def validate_inbox_lines(inbox: DataFrame) -> DataFrame:
    """``(line_id, job, valid)``, one row per landed line however often it was delivered."""
    return with_parsed_parts(inbox).select("line_id", "job", valid_for_job().alias("valid")).distinct()


def quarantine_inbox_lines(inbox: DataFrame) -> DataFrame:
    """The landed lines their job would reject, each once with its first arrival."""
    return earliest_copies(rejected_lines(checked_lines(inbox)))


def inbox_records(checked: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``(job, key STRING, value INT)`` of the valid, non-blank lines.

    ``key`` is the integer key in plain decimal for 'int', token 1 verbatim for
    'string', and the unpadded year-month for 'temp'.  ``checked`` holds
    :func:`with_parsed_parts` columns and a ``valid`` flag; ``keep`` names
    columns carried through, such as ``line_id``.
    """
    job = F.col("job")
    ok = F.col("valid") & ((job == TEMP_JOB) | (F.col("_ntok") > 0))
    key = (
        F.when(job == INT_JOB, F.col("_int1").cast("string"))
        .when(job == STRING_JOB, F.col("_tok1"))
        .otherwise(year_month_label("_year", "_month"))
    )
    # A valid line's second token, when present, is a strict integer.
    value = F.when(job == TEMP_JOB, F.col("_temp")).otherwise(F.coalesce(F.col("_int2"), F.lit(0)))
    return keep_where(checked, ok, *(keep or []), "job", key.alias("key"), value.alias("value"))


def preflight_counts_of(lines: DataFrame, table_name: str, kind: str) -> DataFrame:
    """``(table_name, lines, blank, key_only, bad)`` for one landed line table.

    ``kind`` is the job whose rules decide ``bad``.  One pass with partial
    aggregation; the final aggregate holds one row.
    """
    parts = with_parsed_parts(lines)
    rules = {INT_JOB: int_line_ok, STRING_JOB: string_line_ok, TEMP_JOB: temp_line_ok}
    if kind not in rules:
        raise ValueError(f"unknown job kind {kind!r}")
    bad = ~rules[kind]()
    ntok = F.col("_ntok")

    def count_if(c: Column) -> Column:
        return F.count(F.when(c, F.lit(1)))

    return parts.agg(
        F.count(F.lit(1)).alias("lines"),
        count_if(ntok == 0).alias("blank"),
        count_if(ntok == 1).alias("key_only"),
        count_if(bad).alias("bad"),
    ).select(F.lit(table_name).alias("table_name"), "lines", "blank", "key_only", "bad")


def preflight_counts(pair_lines: DataFrame, token_lines: DataFrame, reading_lines: DataFrame) -> DataFrame:
    """Counts for all three line tables, one row each, before any job runs."""
    return (
        preflight_counts_of(pair_lines, "pair_lines", INT_JOB)
        .unionByName(preflight_counts_of(token_lines, "token_lines", STRING_JOB))
        .unionByName(preflight_counts_of(reading_lines, "reading_lines", TEMP_JOB))
    )
