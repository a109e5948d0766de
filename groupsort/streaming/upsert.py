"""Merge each day's landed integer-pair lines into a kept table of sorted values per key.

A merge parses the day's lines and appends the typed records, ``(line_id, key,
value, day)``; it shuffles nothing and reads nothing kept earlier.  The table
of sorted values is built from the records when it is read: a line that was
merged more than once (a rerun day, or a copy delivered on another day) counts
once, on its earliest day.

So the kept table does not depend on the order of the merges, on any clock, or
on whether a merge was repeated after a failure.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from groupsort.operators.grouping import join_runs
from groupsort.operators.selection import keep_where
from groupsort.operators.validation import INT_JOB, int_line_ok, with_parsed_parts
from groupsort.sources.appended import append_rows, appended_rows, compact_rows
from groupsort.sources.storage import scratch_folder

_MICROS_PER_DAY = 86_400_000_000
_DAY = "arrival_day"  # names the folders of landed rows that are stored by day

RECORDS_SCHEMA = StructType().add("line_id", "long").add("key", "integer").add("value", "integer").add("day", "date")


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int"))


def valid_int_lines(landed: DataFrame) -> DataFrame:
    """``(line_id, key, value, day)`` of the valid, non-blank 'int' lines; copies stay."""
    parts = with_parsed_parts(landed.where(F.col("job") == INT_JOB))
    return keep_where(
        parts, int_line_ok() & (F.col("_ntok") > 0),
        "line_id",
        F.col("_int1").alias("key"),
        F.coalesce(F.col("_int2"), F.lit(0)).alias("value"),
        utc_day("received_at").alias("day"),
    )


def merge_day(landed: DataFrame, state_root: str) -> None:
    """Merge one day's landed rows, or those of any other span, into the kept table."""
    append_rows(valid_int_lines(landed), f"{state_root.rstrip('/')}/records")


def kept_table(spark: SparkSession, state_root: str) -> DataFrame:
    """``(key, sorted_values, last_day)``: one row per key with all values merged so far."""
    records = appended_rows(spark, f"{state_root.rstrip('/')}/records", RECORDS_SCHEMA)
    once = records.groupBy("line_id", "key", "value").agg(F.min("day").alias("day"))
    counted = once.groupBy("key", F.col("value").alias("v")).agg(F.count(F.lit(1)).alias("n"), F.max("day").alias("day"))
    grouped = counted.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("v", "n"))).alias("runs"), F.max("day").alias("last_day")
    )
    return grouped.select("key", join_runs("runs").alias("sorted_values"), "last_day")


def compact_table(spark: SparkSession, state_root: str) -> None:
    """Rewrite what many small merges left as one write; the kept table reads the same, and merges may run meanwhile."""
    compact_rows(spark, f"{state_root.rstrip('/')}/records", RECORDS_SCHEMA)


def by_day(landed: DataFrame) -> Iterator[DataFrame]:
    """The landed rows of each UTC day; rows without an arrival time come as one more part.

    The rows are read once and stored with a folder for each day, so each part
    reads only its own rows.  A day with many rows is written by several tasks.
    """
    path = scratch_folder(landed.sparkSession, "days")
    landed.withColumn(_DAY, utc_day("received_at")).hint("rebalance", _DAY).write.partitionBy(_DAY).parquet(path)
    stored = landed.sparkSession.read.schema(landed.schema)
    # The folders' names tell the days; no row has to be read for that.
    for folder in sorted({file.split("/")[-2] for file in stored.parquet(path).inputFiles()}):
        yield stored.parquet(f"{path}/{folder}")


def upsert_all_days(spark: SparkSession, landed: DataFrame, state_root: str | None = None,
                    merges_at_once: int = 8) -> DataFrame:
    """Merge every landed 'int' line, day by day, and return the kept table.

    The days' merges don't depend on each other, so some run side by side.  A
    fresh state folder under the checkpoint root is used unless ``state_root``
    is given.
    """
    root = state_root or scratch_folder(spark, "upsert")
    with ThreadPoolExecutor(merges_at_once) as pool:
        list(pool.map(lambda day: merge_day(day, root), by_day(landed)))
    return kept_table(spark, root)
