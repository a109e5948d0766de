"""Tables that only ever grow: every write adds a folder, and readers see the rows of all of them.

Nothing is overwritten or deleted, so writers may run side by side, and a
write that is repeated or was cut short only leaves rows twice.  Readers count
such copies once by the rows' own ids.

Compaction keeps reading cheap after many small writes: it adds one write with
the rows of all present ones and then notes which writes it replaces.  Readers
skip those.  Until the note is there both are read, which changes nothing, so
an interrupted compaction leaves the table complete, and a write that runs
beside it is not in the note.  The folders of replaced writes hold nothing that
readers need; :func:`replaced_writes` names them for whoever cleans up.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_WRITE = "write"
_REPLACED = "_replaced"  # readers of the table's folder skip names that start so
_FILE_ROWS = 5_000_000  # rows that a compacted file holds at most


def append_rows(df: DataFrame, root: str) -> None:
    """Add the rows of ``df`` to the table at ``root``, in a folder of their own."""
    df.write.parquet(f"{root}/{_WRITE}=w{uuid.uuid4().hex}")


def _all_rows(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The rows of every write, with the write's name."""
    named = StructType([*schema.fields]).add(_WRITE, "string")
    try:
        return spark.read.schema(named).parquet(root)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], named)
        raise


def replaced_writes(spark: SparkSession, root: str) -> list[str]:
    """The names of the writes whose rows a compaction has taken over; their folders may be deleted."""
    notes = _all_rows(spark, f"{root}/{_REPLACED}", StructType().add("name", "string"))
    return [r.name for r in notes.select("name").distinct().collect()]


def appended_rows(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All rows added so far; an empty DataFrame of ``schema`` before the first write."""
    rows = _all_rows(spark, root, schema)
    gone = replaced_writes(spark, root)
    # A condition on the folder names: the files of replaced writes aren't opened.
    return (rows.where(~F.col(_WRITE).isin(gone)) if gone else rows).select(*schema.names)


def compact_rows(spark: SparkSession, root: str, schema: StructType, withdrawn: DataFrame | None = None) -> int:
    """Replace all present writes by one, with each row once; returns how many were replaced.

    Rows that match ``withdrawn`` on its columns are left out.  One write, or
    none, is left as it is unless rows are to be withdrawn.
    """
    gone = replaced_writes(spark, root)
    rows = _all_rows(spark, root, schema)
    present = rows.where(~F.col(_WRITE).isin(gone)) if gone else rows
    # Only these writes: what is added from here on stays outside.
    names = [r[0] for r in present.select(_WRITE).distinct().collect()]
    if len(names) < (2 if withdrawn is None else 1):
        return 0
    kept = rows.where(F.col(_WRITE).isin(names)).select(*schema.names).distinct()
    if withdrawn is not None:
        kept = kept.join(withdrawn, withdrawn.columns, "left_anti")
    new = f"w{uuid.uuid4().hex}"
    kept.write.option("maxRecordsPerFile", _FILE_ROWS).parquet(f"{root}/{_WRITE}={new}")
    append_rows(spark.createDataFrame([(n,) for n in names], "name string").coalesce(1), f"{root}/{_REPLACED}")
    return len(names)
