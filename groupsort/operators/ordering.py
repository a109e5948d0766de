"""Sorts, global ranks and secondary-sort clustering.

A global rank must not funnel rows into one task, as a window without
``partitionBy`` would.  :func:`global_position` instead range-partitions the
rows, numbers them inside each partition, and adds the size of all earlier
partitions, which is a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groupsort.functions.formatting import utf16_sort_key
from groupsort.sources.storage import stable, stored

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def global_position(df: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ascending ``order``.

    Rows should be distinct on ``order`` (the callers rank distinct keys), so
    the position is a rank without gaps.  The sorted, numbered rows are
    checkpointed, so the per-partition counts and the rows come from one
    materialization even if a task is retried or an executor is lost.
    """
    numbered = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row_id"),
    )
    numbered = stable(numbered)
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    in_part = F.col("_row_id") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    # One row per partition: a bounded broadcast.
    return numbered.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.col("_offset") + in_part + F.lit(1)).alias(name)
    )


def global_running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    before: Mapping[str, str] | None = None,
    through: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums of weight columns over all rows in ascending ``order``.

    Each ``name -> weight`` of ``before`` adds ``name``: the sum of ``weight``
    over the rows strictly before a row; each of ``through`` includes the row
    itself.  All sums come from one sort.  Rows should be distinct on
    ``order``.  As :func:`global_position`, the sorted rows are checkpointed
    and each partition is offset by the totals of the partitions before it
    (one row per partition); the running sum inside a partition moves that
    partition whole to one task, and range partitioning keeps partitions of
    similar size.
    """
    before, through = dict(before or {}), dict(through or {})
    sums = {**before, **through}
    numbered = stable(df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row_id"),
    ))
    totals = numbered.groupBy("_part").agg(*[F.sum(w).alias(f"_total_{n}") for n, w in sums.items()])
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part",
        *[F.coalesce(F.sum(f"_total_{n}").over(earlier), F.lit(0)).alias(f"_offset_{n}") for n in sums],
    )
    rows = Window.partitionBy("_part").orderBy("_row_id")
    frames = {
        **{n: rows.rowsBetween(Window.unboundedPreceding, -1) for n in before},
        **{n: rows.rowsBetween(Window.unboundedPreceding, 0) for n in through},
    }
    # One row per partition: a bounded broadcast.
    return numbered.join(F.broadcast(offsets), "_part").select(
        *df.columns,
        *[
            (F.col(f"_offset_{n}") + F.coalesce(F.sum(w).over(frames[n]), F.lit(0))).alias(n)
            for n, w in sums.items()
        ],
    )


def sort_by_int_keys(pairs: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Distinct ``(key, value)`` pairs with their line count ``n`` and ``pair_rank``.

    ``pair_rank`` is the position in signed ascending order of key, then value,
    the order the integer job's shuffle produces.
    """
    counted = pairs.groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))
    return global_position(counted, [key, value], "pair_rank")


def sort_by_string_key(pairs: DataFrame, key: str = "key") -> DataFrame:
    """Distinct text keys with their line count ``n_lines`` and ``key_rank``.

    ``key_rank`` orders keys by UTF-16 code units, case-sensitive, a proper
    prefix first: '10' before '9', 'B' before 'a', emoji before U+FF5E.
    """
    counted = pairs.groupBy(key).agg(F.count(F.lit(1)).alias("n_lines"))
    return global_position(counted, [utf16_sort_key(key), key], "key_rank")


def cluster_sorted(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   tiebreak: Sequence[str] = ()) -> DataFrame:
    """Make each group's rows adjacent and ordered, without collapsing them.

    One range exchange on ``keys``, ``order`` and ``tiebreak`` and a sort
    inside each partition: reading the partitions (or part files) in order
    gives every group's rows together, ascending by ``order``.  A group is
    not pinned to one task: with a unique ``tiebreak`` column even one hot
    group, or one hot value inside it, splits over adjacent partitions, and
    the sort spills, so no group has to fit in memory.
    """
    return df.orderBy(*keys, *order, *tiebreak)


def secondary_sort(readings: DataFrame) -> DataFrame:
    """Every reading with ``month_rank`` and ``temp_rank``, clustered by month, coldest first.

    ``month_rank`` ranks the distinct (year, month) pairs; ``temp_rank`` is one
    plus the number of the month's readings that are colder, so ties share it.
    Both come from the distinct ``(year, month, temp)`` counts, which are far
    fewer than the readings, in one sort of those counts: a running total of
    the counts gives the readings before each triple, and a running count of
    each month's coldest triple gives the month's rank.  The readings before a
    month are the smallest such total among its triples.  No month is ever
    gathered into one task.  The ranks are joined back on the full triple
    (adaptive execution broadcasts them when their measured size allows,
    otherwise a sort-merge join splits skewed keys), and the final ``orderBy``
    adds ``line_id`` so even one hot (month, temperature) splits across range
    partitions.  The parsed readings are stored first, since several steps read
    them.
    """
    readings = stored(readings, "readings")
    counts = readings.groupBy("year", "month", "temp").agg(F.count(F.lit(1)).alias("n"))
    coldest = counts.groupBy("year", "month").agg(F.min("temp").alias("_coldest"))
    flagged = counts.join(coldest, ["year", "month"]).select(
        "year", "month", "temp", "n", (F.col("temp") == F.col("_coldest")).cast("long").alias("_opens_month"),
    )
    run = global_running_totals(
        flagged, ["year", "month", "temp"], before={"_before": "n"}, through={"month_rank": "_opens_month"}
    )
    month_start = run.groupBy("year", "month").agg(F.min("_before").alias("_month_before"))
    ranks = run.join(month_start, ["year", "month"]).select(
        "year", "month", "temp", "month_rank",
        (F.col("_before") - F.col("_month_before") + F.lit(1)).alias("temp_rank"),
    )
    ranked = readings.join(ranks, ["year", "month", "temp"])
    ids = ["line_id"] if "line_id" in readings.columns else []
    return cluster_sorted(
        ranked.select(*ids, "year", "month", "temp", "month_rank", "temp_rank"),
        ["year", "month"], ["temp"], tiebreak=ids,
    )
