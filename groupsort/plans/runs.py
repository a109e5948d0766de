"""The runs of the jobs: their output folders, and the landed lines that each took in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groupsort.functions.formatting import output_dir_name
from groupsort.operators.ordering import global_running_totals
from groupsort.operators.validation import INT_JOB, STRING_JOB, TEMP_JOB

# The name under which the runs of each inbox job are kept.
RUN_JOBS = {INT_JOB: "int_key", STRING_JOB: "string_key", TEMP_JOB: "monthly_temperatures"}


def name_output_folders(job_runs: DataFrame) -> DataFrame:
    """``(run_id, output_dir, shared)``, one row per distinct run.

    ``output_dir`` is ``mr-`` plus the local start time to the second.  Two
    runs that start within the same second claim the same folder, and since a
    job refuses an existing folder, one of them would fail: both are flagged.
    The clash count is an aggregate joined back, so a crowded second costs a
    skewed join (split by adaptive execution) rather than one huge window.
    """
    runs = job_runs.groupBy("run_id").agg(F.min("started_at").alias("started_at"))
    named = runs.select("run_id", output_dir_name("started_at").alias("output_dir"))
    claims = named.groupBy("output_dir").agg(F.count(F.lit(1)).alias("_claims"))
    return named.join(claims, "output_dir").select(
        "run_id", "output_dir", (F.col("_claims") > 1).alias("shared")
    )


def trace_lines_to_runs(inbox: DataFrame, job_runs: DataFrame) -> DataFrame:
    """``(line_id, run_id, waited_seconds, n_not_ok)``: the first successful run that took in each landed line.

    A run reads all lines of its job that landed at or before its start, which
    is in UTC.  ``n_not_ok`` counts the runs without success in between; a line
    that no successful run has read yet has a null run and counts all of them.
    Copies of a line count from the earliest.

    Lines and starts are sorted together by job and time.  A line's run is the
    next successful start, so both have the same number of such starts before
    them, and a running count finds it without comparing lines with runs.
    """
    run_job = F.coalesce(*[F.when(F.col("job") == job, name) for job, name in RUN_JOBS.items()], F.lit(""))
    lines = inbox.groupBy("line_id").agg(F.min("received_at").alias("_at"), F.min("job").alias("job")).select(
        run_job.alias("job"), F.unix_micros("_at").alias("at"), F.lit(False).alias("is_start"), "line_id",
        F.lit(None).cast("long").alias("run_id"), F.lit(0).alias("ok"), F.lit(0).cast("long").alias("not_ok"))

    started = F.to_timestamp(F.concat(F.col("started_at").cast("timestamp_ntz").cast("string"), F.lit("Z")))
    runs = job_runs.where(F.col("job").isin(*RUN_JOBS.values())).groupBy("run_id").agg(
        F.min("job").alias("job"), F.unix_micros(F.min(started)).alias("at"), F.min("status").alias("status"))
    worked = F.col("status").eqNullSafe("ok")
    starts = runs.groupBy("job", "at").agg(F.min(F.when(worked, F.col("run_id"))).alias("run_id"), F.count_if(~worked).alias("not_ok"))
    # Every job ends with an open start, which takes the lines that still wait.
    still_open = job_runs.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, ["", *RUN_JOBS.values()]))).alias("job"), F.lit(None).cast("long").alias("at"),
        F.lit(None).cast("long").alias("run_id"), F.lit(0).cast("long").alias("not_ok"), F.lit(1).alias("ok"))
    starts = starts.withColumn("ok", F.col("run_id").isNotNull().cast("int")).unionByName(still_open)
    starts = starts.select("job", "at", F.lit(True).alias("is_start"), F.lit(None).cast("long").alias("line_id"), "run_id", "ok", "not_ok")

    counted = global_running_totals(
        lines.unionByName(starts), ["job", F.col("at").asc_nulls_last(), "is_start"], before={"_ok": "ok", "_not_ok": "not_ok"})
    taken = counted.where("ok = 1").select("_ok", "run_id", F.col("at").alias("_start"), F.col("_not_ok").alias("_until"))
    return counted.where("NOT is_start").drop("run_id").join(taken, "_ok").select(
        "line_id", "run_id", F.floor((F.col("_start") - F.col("at")) / 1_000_000).alias("waited_seconds"),
        (F.col("_until") - F.col("_not_ok")).alias("n_not_ok"))
