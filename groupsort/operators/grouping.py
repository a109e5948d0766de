"""Group records by key and list each group's values in ascending order.

The plan pre-aggregates before it shuffles whole groups:

1. ``(keys..., value) -> n`` with a partial (map-side) count.  The first
   exchange hashes on the key *and* the value, so a hot key's rows spread over
   every reducer, and repeated values collapse to one row before that.
2. ``keys -> [(value, n), ...]``.  The second exchange moves one row per
   distinct value of a key, never one per input row.
3. The runs are sorted by value and expanded back to every value, duplicates
   kept, inside generated code.

``collect_list`` alone promises no order after a shuffle, so the sort happens
in the aggregate, on the runs, never on an earlier ``orderBy``.  NULL values
are skipped when the runs are expanded (not by a filter, which Catalyst would
push into the parsing step), so a group lists only its values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


_ROW_LIMIT = 2**31 - 1  # bytes of a text, or values of an array


def _names(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def value_runs(records: DataFrame, keys: str | Sequence[str], value: str,
               order: Sequence[Column] | None = None) -> DataFrame:
    """``(keys..., runs ARRAY<STRUCT<v, n>>, n_values BIGINT)``, runs sorted by value.

    With ``order`` (expressions of the keys), the groups come out in that
    order: the value counts are range-partitioned on it, which also clusters
    each key in one partition, so the grouping needs no further exchange and
    a sort inside each partition completes a total order.  The range
    boundaries are sampled from the compact counts, never from the built
    value lists.
    """
    key_cols = _names(keys)
    counted = records.groupBy(*key_cols, value).agg(F.count(F.lit(1)).alias("n"))
    v = F.col(value)
    group_by: list[Column | str] = list(key_cols)
    if order is not None:
        sort_cols = [o.alias(f"_order{i}") for i, o in enumerate(order)]
        counted = counted.select("*", *sort_cols).repartitionByRange(*[f"_order{i}" for i in range(len(order))])
        group_by = [f"_order{i}" for i in range(len(order))] + key_cols
    grouped = counted.groupBy(*group_by).agg(
        F.sort_array(F.collect_list(F.struct(v.alias("v"), F.col("n")))).alias("runs"),
        F.coalesce(F.sum(F.when(v.isNotNull(), F.col("n"))), F.lit(0)).alias("n_values"),
    )
    if order is not None:
        grouped = grouped.sortWithinPartitions(*[f"_order{i}" for i in range(len(order))])
    return grouped.select(*key_cols, "runs", "n_values")


def _present(runs: Column | str) -> Column:
    r = F.col(runs) if isinstance(runs, str) else runs
    return F.filter(r, lambda x: x["v"].isNotNull())


def _times(n: Column, size: Column | int = 1) -> Column:
    """``n`` as the 32-bit count that repeating takes; fails when ``n`` items of ``size`` exceed one row."""
    return F.when(n * size <= _ROW_LIMIT, n.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("a value occurs too often for one row: "), n.cast("string")))
    )


def expand_runs(runs: Column | str) -> Column:
    """Every value of the runs, in order, each repeated as often as it occurred."""
    return F.flatten(F.transform(_present(runs), lambda x: F.array_repeat(x["v"], _times(x["n"]))))


def join_runs(runs: Column | str) -> Column:
    """The values of the runs as ``v1,v2,...`` in plain decimal, no spaces."""

    def repeated(run: Column) -> Column:
        value = F.concat(F.lit(","), run["v"].cast("string"))
        return F.repeat(value, _times(run["n"], F.length(value)))

    return F.substr(F.array_join(F.transform(_present(runs), repeated), ""), F.lit(2))


def group_sorted_values(records: DataFrame, keys: str | Sequence[str], value: str) -> DataFrame:
    """``(keys..., sorted_values ARRAY, n_values BIGINT)``: each group's values ascending."""
    key_cols = _names(keys)
    return value_runs(records, key_cols, value).select(
        *key_cols, expand_runs("runs").alias("sorted_values"), "n_values"
    )


def group_sorted_concat(records: DataFrame, keys: str | Sequence[str], value: str,
                        order: Sequence[Column] | None = None) -> DataFrame:
    """``(keys..., sorted_values STRING)``: each group's values ascending, joined by ','.

    ``order`` asks for the groups in that key order (see :func:`value_runs`).
    """
    key_cols = _names(keys)
    return value_runs(records, key_cols, value, order).select(
        *key_cols, join_runs("runs").alias("sorted_values")
    )
