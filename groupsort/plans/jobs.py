"""The three ordered-grouping jobs, from raw lines to ordered ``key, sorted_values`` rows.

Each job is ingest, then grouping with sorted values in key order.  The
physical plan is a text or Parquet scan with the parsing fused in, a hash
exchange of the partial ``(key, value)`` counts, and one range exchange of
those counts on the key, after which each partition builds its keys' value
lists and sorts its keys locally: part files read in name order ascend.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from groupsort.functions.formatting import utf16_sort_key, year_month_label
from groupsort.operators.grouping import group_sorted_concat
from groupsort.operators.ingest import ingest_int_pairs, ingest_string_pairs, ingest_temperatures
from groupsort.sources.text import scan_text_lines, write_to_run_folder


def job_int_key(lines: DataFrame) -> DataFrame:
    """``(key INT, sorted_values STRING)`` in numeric key order (3 before 20).

    ``007``, ``+7`` and ``7`` are one key; any malformed line fails the job.
    """
    return group_sorted_concat(ingest_int_pairs(lines), "key", "value", order=[F.col("key")])


def job_string_key(lines: DataFrame) -> DataFrame:
    """``(key STRING, sorted_values STRING)`` in UTF-16 key order ('10' before '9').

    Keys are verbatim tokens; a malformed value fails the job.
    """
    return group_sorted_concat(ingest_string_pairs(lines), "key", "value", order=[utf16_sort_key("key")])


def job_monthly_temperatures(lines: DataFrame) -> DataFrame:
    """``(year_month STRING, sorted_values STRING)``: every temperature of a month, coldest first.

    Months are ordered numerically (2000-2 before 2000-10) and labelled
    without padding; months 02 and 2 are one month, month 13 is a month.
    """
    grouped = group_sorted_concat(
        ingest_temperatures(lines), ["year", "month"], "temp", order=[F.col("year"), F.col("month")]
    )
    return grouped.select(
        year_month_label("year", "month").alias("year_month"), "sorted_values"
    )


# How each job names its key column in the written lines.
_JOBS = {
    "int_key": (job_int_key, "key"),
    "string_key": (job_string_key, "key"),
    "monthly_temperatures": (job_monthly_temperatures, "year_month"),
}


def run_job(spark: SparkSession, job: str, input_path: str, output_root: str) -> str:
    """Run a job from landed text files to a new ``mr-<start time>`` folder.

    Returns the folder written.  The folder must not exist yet; a malformed
    line fails the run before anything is committed.
    """
    build, key = _JOBS[job]
    result = build(scan_text_lines(spark, input_path))
    return write_to_run_folder(result, key, "sorted_values", output_root)
