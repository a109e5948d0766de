"""Working with the results that earlier runs left behind, without their raw lines.

A run's output folder holds one ``key<TAB>v1,v2,...`` line per key.  Its value
lists are taken apart into counts of equal values, which add up over any number
of runs and can be subtracted from each other, and joined to lists again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groupsort.functions.formatting import utf16_sort_key
from groupsort.functions.parsing import strict_int
from groupsort.operators.grouping import expand_runs, join_runs
from groupsort.sources.storage import stored
from groupsort.sources.text import write_key_value_text


def read_run_outputs(spark: SparkSession, folders: Sequence[str] | str) -> DataFrame:
    """``(output, key, sorted_values)`` of every line in the output folders.

    ``output`` is the folder that holds the line's file.  ``folders`` may also
    name folders of output folders.  Keys stay verbatim.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(folders)
    tab = F.instr("value", "\t")
    return lines.select(
        F.regexp_extract("_metadata.file_path", r"^(.*)/", 1).alias("output"),
        F.when(tab > 0, F.substr("value", F.lit(1), tab - 1)).otherwise(F.col("value")).alias("key"),
        F.when(tab > 0, F.substr("value", tab + 1)).alias("sorted_values"),
    )


def _values(results: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` and ``value`` for every value of the lists; ``first`` marks one value of each list.

    A list that doesn't consist of integers fails the job with its text.
    """
    places = results.select(*columns, F.posexplode(F.split("sorted_values", ",")).alias("_place", "_text"))
    bad = F.raise_error(F.concat(F.lit("not a value of a result: "), F.col("_text")))
    value = F.coalesce(strict_int("_text"), bad.cast("int"))
    return places.withColumns({"value": value, "first": (F.col("_place") == 0).cast("int")}).drop("_place", "_text")


def merge_results(outputs: DataFrame) -> DataFrame:
    """``(key, sorted_values, n_outputs)`` of all ``outputs`` together, in the string job's key order.

    Equal values of a key are counted before anything moves to the key's
    partition, so a hot key's lists are merged by many tasks.  The order of the
    outputs doesn't matter; no outputs give an empty result.
    """
    counted = _values(outputs, "key").groupBy("key", F.col("value").alias("v")).agg(
        F.count("*").alias("n"), F.sum("first").alias("outputs"))
    # One exchange clusters each key and orders the keys.  The sort key is computed again after it, not moved.
    order = utf16_sort_key("key")
    grouped = counted.repartitionByRange(order).groupBy(order.alias("_order"), "key").agg(
        F.sort_array(F.collect_list(F.struct("v", "n"))).alias("runs"), F.sum("outputs").alias("n_outputs"))
    return grouped.sortWithinPartitions("_order").select("key", join_runs("runs").alias("sorted_values"), "n_outputs")


def merge_run_outputs(spark: SparkSession, folders: Sequence[str] | str, target: str) -> DataFrame:
    """Merge the text outputs in ``folders`` into the new folder ``target``; returns :func:`merge_results`.

    ``target`` holds one ``key<TAB>sorted_values`` line per key, like the merged
    outputs, so it can be merged again.  A folder that exists is refused.
    """
    merged = stored(merge_results(read_run_outputs(spark, folders)), "merged-outputs")
    write_key_value_text(merged, "key", "sorted_values", target)
    return merged


def compare_results(old: DataFrame, new: DataFrame, keys: Sequence[str] = ("job", "key")) -> DataFrame:
    """``(keys..., change, only_old, only_new)``: the groups whose value lists differ.

    ``old`` and ``new`` hold ``keys`` and ``sorted_values``.  ``change`` is
    ``added``, ``removed`` or ``changed``.  ``only_old`` lists each value that
    ``old`` holds more often, repeated by the excess, in ascending order, and
    ``only_new`` the reverse.  Values cancel out before a group is gathered, so
    it costs as much as its difference and not as its lists.
    """
    sides = [_values(side, *keys).withColumn("_sign", F.lit(sign)) for side, sign in ((old, -1), (new, 1))]
    present = lambda sign: F.max(F.col("_sign") == sign)
    excess = sides[0].unionByName(sides[1]).groupBy(*keys, F.col("value").alias("v")).agg(
        F.sum("_sign").alias("n"), present(-1).alias("_old"), present(1).alias("_new"))
    more = lambda sign: F.sort_array(F.collect_list(F.when(
        F.col("n") * sign > 0, F.struct("v", (F.col("n") * sign).alias("n")))))
    groups = excess.groupBy(*keys).agg(
        F.max("_old").alias("_old"), F.max("_new").alias("_new"), more(-1).alias("_less"), more(1).alias("_more"))
    change = F.when(~F.col("_old"), "added").when(~F.col("_new"), "removed").otherwise("changed")
    return groups.where((F.size("_less") > 0) | (F.size("_more") > 0)).select(
        *keys, change.alias("change"), expand_runs("_less").alias("only_old"), expand_runs("_more").alias("only_new"))
