"""Landed text files in, ``key<TAB>values`` text files out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groupsort.functions.formatting import output_dir_name_now


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(path, line)``: one record per line of every text file under ``path``.

    Spark's line reader ends a line at LF, CR or CRLF and splits large files
    into parallel ranges.  Files in nested folders are read too.  ``path`` is
    the file each line came from.
    """
    return spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("line")
    )


def key_value_lines(df: DataFrame, key: Column | str, value: Column | str) -> DataFrame:
    """One ``key<TAB>value`` string per row: unquoted, no header."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return df.select(F.concat_ws("\t", k.cast("string"), v.cast("string")).alias("value"))


def write_key_value_text(df: DataFrame, key: Column | str, value: Column | str, path: str) -> str:
    """Write ``key<TAB>value`` lines to the new folder ``path``.

    A folder that already exists is refused.  The text writer never quotes,
    unlike CSV, and keeps each partition's order, so an ordered DataFrame
    gives part files that ascend when read in name order.
    """
    key_value_lines(df, key, value).write.mode("errorifexists").text(path)
    return path


def write_to_run_folder(df: DataFrame, key: Column | str, value: Column | str, root: str) -> str:
    """Write to ``root/mr-<yyyyMMddHHmmss>``, named from the local clock at the start."""
    return write_key_value_text(df, key, value, f"{root.rstrip('/')}/{output_dir_name_now()}")
