"""Where intermediate results live: the session's shared checkpoint folder.

Lineage is cut with reliable ``checkpoint()`` (never a local checkpoint), so a
lost executor costs a re-read from shared storage, not a recomputation that
could number rows differently.  Scratch tables for incremental jobs go in a
fresh folder under the same shared location.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    The Spark context is pointed at it when it was set after start-up.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is not None:
        root = root or sc.getConf().get(CHECKPOINT_CONF, None)
        if not root and sc.getCheckpointDir():
            return sc.getCheckpointDir()
        if root and not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: name a shared folder for checkpoints and scratch tables"
        )
    return root.rstrip("/")


def stable(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint root, for one run's tables."""
    return f"{checkpoint_root(spark)}/groupsort-{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as a table to a new scratch folder and read back.

    Unlike a checkpoint, the table is columnar and of known size, so later
    steps read only the columns they need and joins can be planned by size.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
