"""All three jobs at once over the shared landing table, quarantining bad lines.

Unlike the stand-alone jobs, a malformed line never fails the run: it is held
apart with its id, job and text, and the valid lines of every job are grouped
in a single shuffle keyed by ``(job, key)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groupsort.operators.grouping import group_sorted_concat
from groupsort.operators.validation import (
    checked_lines,
    earliest_copies,
    inbox_records,
    rejected_lines,
)
from groupsort.sources.storage import stored
from groupsort.sources.tables import write_table


def sorted_values_by_job(checked: DataFrame) -> DataFrame:
    """``(job, key, sorted_values)`` from checked lines; copies count once, by ``line_id``."""
    records = inbox_records(checked, keep=["line_id"]).distinct()
    return group_sorted_concat(records, ["job", "key"], "value")


def inbox_sorted_values(inbox: DataFrame) -> DataFrame:
    """``(job, key STRING, sorted_values STRING)``: one row per job and group of valid lines."""
    return sorted_values_by_job(checked_lines(inbox))


def run_inbox_jobs(inbox: DataFrame, output_root: str) -> dict[str, str]:
    """Write the quarantine and each job's groups under the new folder ``output_root``.

    ``quarantine/`` holds the rejected lines as Parquet (line_id, job, path,
    line, first_received_at); ``groups/job=<name>/`` holds that job's
    ``key<TAB>sorted_values`` lines.  The checked lines are stored once and
    feed both outputs.
    """
    root = output_root.rstrip("/")
    quarantine, groups = f"{root}/quarantine", f"{root}/groups"
    checked = stored(checked_lines(inbox), "checked-inbox")
    write_table(earliest_copies(rejected_lines(checked)), quarantine)
    line = F.concat_ws("\t", "key", "sorted_values").alias("value")
    sorted_values_by_job(checked).select("job", line).write.partitionBy("job").mode("errorifexists").text(groups)
    return {"quarantine": quarantine, "groups": groups}
