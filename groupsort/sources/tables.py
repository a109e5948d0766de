"""Reading the landed tables and writing results as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The landed inputs and the columns the jobs read from them.
LINE_TABLES = ("pair_lines", "token_lines", "reading_lines")
INBOX_TABLE = "inbox_lines"
RUNS_TABLE = "job_runs"


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """Read table ``name`` (one Parquet dataset) from ``folder``, keeping only ``columns``.

    Selecting the columns up front makes the Parquet scan read only those.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def read_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``(line_id, line)`` of one of the landed line tables."""
    return read_table(spark, folder, name, "line_id", "line")


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a Parquet table at ``path``; an existing table is refused by default."""
    df.write.mode(mode).parquet(path)
