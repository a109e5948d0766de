"""The three ordered-grouping jobs, run continuously over landed inbox files.

A Structured Streaming query reads the landing folder; each micro-batch is
parsed and appended to two tables under one state root:

* ``records/``     valid records ``(line_id, path, job, key, value)``;
* ``quarantine/``  rejected lines with ``line_id``, ``job``, ``path``, ``line``
  and arrival time.

The groups and the quarantine are built from these tables when they are read,
so they are current after every batch, and a batch costs the same however long
the stream has run.  Redelivered copies count once, by ``line_id``, however
many batches apart they arrive, and late rows are never dropped: there is no
watermark.  A batch that is replayed after a restart appends the same rows once
more, which changes nothing, so together with the query's checkpoint no line is
lost or counted twice.  A malformed line never stops the stream.

Files that prove faulty can be withdrawn: a third table, ``withdrawn/``, names
them, and the results are from then on as if they had never arrived.  After many
batches, :func:`compact_state` rewrites the tables' small writes as one each and
leaves withdrawn rows out.  Batches may be merged meanwhile.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from groupsort.operators.grouping import group_sorted_concat
from groupsort.operators.validation import (
    checked_lines,
    earliest_copies,
    inbox_records,
    rejected_lines,
)
from groupsort.sources.appended import append_rows, appended_rows, compact_rows

INBOX_SCHEMA = (
    StructType().add("line_id", "long").add("job", "string").add("path", "string").add("line", "string")
    .add("received_at", "timestamp")
)
RECORDS_SCHEMA = (
    StructType().add("line_id", "long").add("path", "string").add("job", "string").add("key", "string")
    .add("value", "integer")
)
WITHDRAWN_SCHEMA = StructType().add("path", "string")


def merge_inbox_batch(batch: DataFrame, state_root: str) -> None:
    """Add one batch of landed rows to the state tables (see the module notes)."""
    root = state_root.rstrip("/")
    checked = checked_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        append_rows(rejected_lines(checked), f"{root}/quarantine")
        append_rows(inbox_records(checked, keep=["line_id", "path"]), f"{root}/records")
    finally:
        checked.unpersist()


def start_inbox_stream(spark: SparkSession, landing: str, state_root: str,
                       files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the continuous jobs over the Parquet files landing in ``landing``.

    Progress is kept in ``state_root/progress``; starting again with the same
    ``state_root`` resumes after the last committed batch.  With
    ``available_now`` the query takes every file present and then stops;
    otherwise it keeps polling for new files.
    """
    root = state_root.rstrip("/")
    source = (
        spark.readStream.schema(INBOX_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )
    writer = (
        source.writeStream
        .option("checkpointLocation", f"{root}/progress")
        .foreachBatch(lambda df, batch_id: merge_inbox_batch(df, root))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def withdraw_files(paths: DataFrame, state_root: str) -> None:
    """Take the files named in ``paths`` (column ``path``) out of the results, whenever their lines arrive.

    Repeating this changes nothing.  A corrected file has to come under a new name.
    """
    append_rows(paths.select("path").where("path IS NOT NULL").distinct(), f"{state_root.rstrip('/')}/withdrawn")


def _present_rows(spark: SparkSession, state_root: str, table: str, schema: StructType) -> DataFrame:
    """The rows of a state table that don't come from withdrawn files."""
    root = state_root.rstrip("/")
    withdrawn = appended_rows(spark, f"{root}/withdrawn", WITHDRAWN_SCHEMA)
    return appended_rows(spark, f"{root}/{table}", schema).join(withdrawn, "path", "left_anti")


def compact_state(spark: SparkSession, state_root: str) -> None:
    """Rewrite the many small writes of the state tables as one each, without the lines of withdrawn files."""
    root = state_root.rstrip("/")
    withdrawn = appended_rows(spark, f"{root}/withdrawn", WITHDRAWN_SCHEMA).distinct()
    compact_rows(spark, f"{root}/records", RECORDS_SCHEMA, withdrawn)
    compact_rows(spark, f"{root}/quarantine", INBOX_SCHEMA, withdrawn)


def stream_groups(spark: SparkSession, state_root: str) -> DataFrame:
    """The current result: ``(job, key, sorted_values)`` after the last merged batch."""
    records = _present_rows(spark, state_root, "records", RECORDS_SCHEMA)
    return group_sorted_concat(records.select("line_id", "job", "key", "value").distinct(), ["job", "key"], "value")


def stream_quarantine(spark: SparkSession, state_root: str) -> DataFrame:
    """The quarantined lines so far, each ``line_id`` once with its earliest arrival."""
    return earliest_copies(_present_rows(spark, state_root, "quarantine", INBOX_SCHEMA))
