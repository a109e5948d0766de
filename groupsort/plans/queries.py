"""Every job and operator as a query over a folder of landed tables.

Each function takes a ``SparkSession`` and the folder holding the tables
(``pair_lines``, ``token_lines``, ``reading_lines``, ``inbox_lines``,
``job_runs``, one Parquet dataset each) and returns a DataFrame.  Actions run
only where a step must materialize (global ranks, incremental merges).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groupsort.functions.formatting import utf16_sort_key, year_month_label
from groupsort.operators import grouping, ingest, ordering, reports, spellings, validation, visits
from groupsort.operators.selection import keep_where
from groupsort.plans import inbox as inbox_plan
from groupsort.plans import jobs, runs
from groupsort.sources.storage import scratch_folder
from groupsort.sources.tables import read_lines, read_table
from groupsort.sources.text import scan_text_lines, write_key_value_text
from groupsort.streaming.upsert import upsert_all_days

# The job that reads each line table.
JOB_OF_TABLE = {"pair_lines": validation.INT_JOB, "token_lines": validation.STRING_JOB, "reading_lines": validation.TEMP_JOB}


def _inbox(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "inbox_lines", "line_id", "job", "path", "line", "received_at")


def job_int_key(spark: SparkSession, folder: str) -> DataFrame:
    """The integer-key job over ``pair_lines``."""
    return jobs.job_int_key(read_lines(spark, folder, "pair_lines"))


def job_string_key(spark: SparkSession, folder: str) -> DataFrame:
    """The string-key job over ``token_lines``."""
    return jobs.job_string_key(read_lines(spark, folder, "token_lines"))


def job_monthly_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    """The temperature job over ``reading_lines``."""
    return jobs.job_monthly_temperatures(read_lines(spark, folder, "reading_lines"))


def ingest_int_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, key, value)`` of every non-blank line of ``pair_lines``."""
    return ingest.ingest_int_pairs(read_lines(spark, folder, "pair_lines"))


def ingest_string_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, key, value)`` of every non-blank line of ``token_lines``."""
    return ingest.ingest_string_pairs(read_lines(spark, folder, "token_lines"))


def ingest_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, year, month, temp)`` of every line of ``reading_lines``."""
    return ingest.ingest_temperatures(read_lines(spark, folder, "reading_lines"))


def filter_blank_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of ``pair_lines`` that hold a token, unchanged."""
    return ingest.filter_blank_lines(read_lines(spark, folder, "pair_lines"))


def fill_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """The key-only lines of ``token_lines`` with value 0."""
    return ingest.fill_missing_values(read_lines(spark, folder, "token_lines"))


def label_year_month(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, year_month)`` for every reading; the temperature must still parse."""
    readings = ingest.ingest_temperatures(read_lines(spark, folder, "reading_lines"))
    return readings.select("line_id", year_month_label("year", "month").alias("year_month"))


def sort_by_int_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct integer pairs with their count and rank in signed key, value order."""
    pairs = ingest.ingest_int_pairs(read_lines(spark, folder, "pair_lines"))
    return ordering.sort_by_int_keys(pairs).select("key", "value", "n", "pair_rank")


def sort_by_string_key(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct text keys with their line count and rank in UTF-16 order."""
    pairs = ingest.ingest_string_pairs(read_lines(spark, folder, "token_lines"))
    return ordering.sort_by_string_key(pairs).select("key", "n_lines", "key_rank")


def secondary_sort(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading, clustered by month and ordered by temperature, with both ranks."""
    return ordering.secondary_sort(ingest.ingest_temperatures(read_lines(spark, folder, "reading_lines")))


def cluster_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading as its own row, each month's rows together and coldest first.

    Partitions (and the part files a writer makes of them) read in order give
    the months in order; a big month spans adjacent partitions.
    """
    readings = ingest.ingest_temperatures(read_lines(spark, folder, "reading_lines"))
    return ordering.cluster_sorted(readings, ["year", "month"], ["temp"], tiebreak=["line_id"])


def group_sorted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each integer key with the ascending array of all its values and their count."""
    pairs = ingest.ingest_int_pairs(read_lines(spark, folder, "pair_lines"))
    return grouping.group_sorted_values(pairs, "key", "value")


def group_sorted_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    """Each (year, month) with the ascending array of all its temperatures and their count."""
    readings = ingest.ingest_temperatures(read_lines(spark, folder, "reading_lines"))
    return grouping.group_sorted_values(readings, ["year", "month"], "temp")


def group_sorted_string_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each verbatim text key with the ascending array of all its values and their count."""
    pairs = ingest.ingest_string_pairs(read_lines(spark, folder, "token_lines"))
    return grouping.group_sorted_values(pairs, "key", "value")


def group_sorted_concat(spark: SparkSession, folder: str) -> DataFrame:
    """Each (year, month) with all its temperatures ascending, joined by ','; no order of rows."""
    readings = ingest.ingest_temperatures(read_lines(spark, folder, "reading_lines"))
    return grouping.group_sorted_concat(readings, ["year", "month"], "temp")


def sink_key_value_text(spark: SparkSession, folder: str) -> DataFrame:
    """The string job's ``key<TAB>sorted_values`` lines, written to a new folder and read back.

    The folder is a fresh one under the checkpoint root.  Lines come back as
    the text reader sees them, with the file each came from.
    """
    out = scratch_folder(spark, "key-value-text")
    result = jobs.job_string_key(read_lines(spark, folder, "token_lines"))
    write_key_value_text(result, "key", "sorted_values", out)
    return scan_text_lines(spark, out).select("line")


def preflight_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Line, blank, key-only and bad-line counts of the three line tables."""
    return validation.preflight_counts(
        read_lines(spark, folder, "pair_lines"),
        read_lines(spark, folder, "token_lines"),
        read_lines(spark, folder, "reading_lines"),
    )


def cluster_int_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every value of every integer key as a row with its place, by key, then place."""
    return reports.place_in_groups(ingest_int_pairs(spark, folder))


def cluster_string_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every value of every text key as a row with its place, by key in UTF-16 order, then place."""
    return reports.place_in_groups(ingest_string_pairs(spark, folder), [utf16_sort_key("key")])


def _valid_records(spark: SparkSession, folder: str, *keep: str) -> DataFrame:
    """``(table_name, keep..., job, key, value)`` of the lines in the three line tables that their job would accept."""
    records = [
        validation.inbox_records(validation.checked_lines(
            read_table(spark, folder, table, "line", *keep).withColumn("job", F.lit(job))), list(keep),
        ).withColumn("table_name", F.lit(table))
        for table, job in JOB_OF_TABLE.items()
    ]
    return reduce(DataFrame.unionByName, records)


def largest_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each job's 100 groups with the longest value lists; lines the job would reject are left out."""
    return reports.largest_groups(_valid_records(spark, folder))


def score_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """How unlike the other files' values each landed file's are spread; lines the job would reject give none."""
    files = [read_table(spark, folder, table, "path").withColumn("table_name", F.lit(table)) for table in JOB_OF_TABLE]
    return reports.score_files(reduce(DataFrame.unionByName, files), _valid_records(spark, folder, "path"))


def rejoin_split_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Text keys that differ only in case, Unicode form or invisible characters, with all their values."""
    return spellings.rejoin_split_groups(ingest_string_pairs(spark, folder))


def monthly_temperature_trends(spark: SparkSession, folder: str) -> DataFrame:
    """How fast each calendar month warms or cools over all years."""
    return reports.monthly_trends(ingest_temperatures(spark, folder))


def user_visit_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's visits with what happened in them, in time order."""
    return visits.user_visits(read_table(spark, folder, "events"))


def trace_lines_to_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The first successful run that took in each landed line, and how long the line waited for it."""
    return runs.trace_lines_to_runs(
        read_table(spark, folder, "inbox_lines", "line_id", "job", "received_at"),
        read_table(spark, folder, "job_runs", "run_id", "job", "started_at", "status"))


def monthly_temperature_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's range and median, and its departure from the month's normal over all years."""
    return reports.monthly_report(ingest_temperatures(spark, folder))


def place_landed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid landed reading's place among the archive's temperatures of its calendar month."""
    inbox = read_table(spark, folder, "inbox_lines", "line_id", "job", "line").where(F.col("job") == validation.TEMP_JOB)
    parsed = validation.checked_lines(inbox)
    landed = keep_where(parsed, F.col("valid"), "line_id", F.col("_year").alias("year"), F.col("_month").alias("month"),
                        F.col("_temp").alias("temp")).distinct()
    return reports.place_readings(landed, ingest_temperatures(spark, folder))


def validate_inbox_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, job, valid)`` for every distinct landed line."""
    return validation.validate_inbox_lines(_inbox(spark, folder))


def quarantine_inbox_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct landed lines their job would reject."""
    return validation.quarantine_inbox_lines(_inbox(spark, folder))


def inbox_sorted_values(spark: SparkSession, folder: str) -> DataFrame:
    """All three jobs over the landing table, valid lines only."""
    return inbox_plan.inbox_sorted_values(_inbox(spark, folder))


def name_output_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's output folder and whether another run claims it too."""
    return runs.name_output_folders(read_table(spark, folder, "job_runs", "run_id", "started_at"))


def upsert_sorted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the landing table's integer lines into a kept table, day batch by day batch."""
    inbox = read_table(spark, folder, "inbox_lines", "line_id", "job", "line", "received_at")
    return upsert_all_days(spark, inbox.where(F.col("job") == validation.INT_JOB))
