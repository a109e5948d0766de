"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groupsort.sources.storage import stable


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` ``(a, b)``; a component is named by its least node.

    Each round every node takes the least name among its neighbours' and then
    that name's own name, so names travel twice as far each time.  Rounds are
    checkpointed to shared storage and only a count reaches the driver.
    """
    both = stable(edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct())
    names = stable(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("component")))
    while True:
        heard = both.join(names.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("component").alias("_heard"))
        nearer = names.join(heard, "node").select(
            "node", F.col("component").alias("_old"), F.least("component", "_heard").alias("_name"))
        farther = names.select(F.col("node").alias("_name"), F.col("component").alias("_its"))
        renamed = stable(nearer.join(farther, "_name").select(
            "node", "_old", F.least("_name", "_its").alias("component")))
        names = renamed.select("node", "component")
        if renamed.where("component != _old").isEmpty():
            return names
