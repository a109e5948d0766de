"""Facts about groups that need no value lists: places, sizes and medians.

All of them work on counts of distinct values, so a hot group is spread over
every task before anything is gathered by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groupsort.operators.ordering import global_running_totals
from groupsort.sources.storage import stored

_PIECE = 100_000  # equal values that one task expands at once


def place_in_groups(pairs: DataFrame, order: Sequence[Column | str] = ("key",)) -> DataFrame:
    """``(key, pos, value)``: every value of ``pairs`` as a row, with its place in its group from 1.

    Rows come out by ``order`` (expressions of the key), then ``pos``, over
    partitions of similar size, so part files read in name order ascend and a
    group may span many of them.  Places come from running totals of the
    ``(key, value)`` counts; no group is gathered into one task.
    """
    counts = pairs.groupBy("key", "value").agg(F.count("*").alias("n"))
    run = global_running_totals(counts, [*order, "value"], before={"_before": "n"})
    starts = run.groupBy("key").agg(F.min("_before").alias("_start"))
    first = F.col("_before") - F.col("_start") + 1
    placed = run.join(starts, "key").select("key", "value", first.alias("_first"), (first + F.col("n") - 1).alias("_last"))
    # A value that occurs very often is expanded by many tasks.
    pieces = placed.select(
        "key", "value", "_last", F.explode(F.sequence("_first", "_last", F.lit(_PIECE).cast("long"))).alias("_from"),
    ).repartition("key", "value", "_from")
    until = F.least(F.col("_from") + (_PIECE - 1), "_last")
    return pieces.select("key", F.explode(F.sequence("_from", until)).alias("pos"), "value").orderBy(*order, "pos")


def largest_groups(records: DataFrame, group: str = "table_name", most: int = 100) -> DataFrame:
    """The groups of ``(group, key, value)`` records with the longest value lists, as text, in each ``group``.

    ``list_bytes`` is the length of the values joined by commas, and
    ``size_rank`` is at most ``most``; ties share a rank and all stay.  Each
    task passes on only its own largest groups.
    """
    digits = F.length(F.col("value").cast("string"))
    sizes = records.groupBy(group, "key").agg(
        F.count("*").alias("n_values"), (F.sum(digits + 1) - 1).alias("list_bytes"))
    by_size = Window.partitionBy(group).orderBy(F.desc("list_bytes"))
    return sizes.withColumn("size_rank", F.rank().over(by_size).cast("long")).where(F.col("size_rank") <= most)


def monthly_report(readings: DataFrame) -> DataFrame:
    """Count, coldest, median and warmest temperature of each (year, month), and how far it is from normal.

    ``normal`` is the median over all years of that month number.  Medians are
    exact, the mean of the middle two for an even count.
    """
    counts = readings.groupBy("year", "month", "temp").agg(F.count("*").alias("n"))
    median = F.percentile("temp", F.lit(0.5), F.col("n"))
    months = counts.groupBy("year", "month").agg(
        F.sum("n").alias("n_readings"), F.min("temp").alias("coldest"), median.alias("median"),
        F.max("temp").alias("warmest"))
    normals = counts.groupBy("month").agg(median.alias("normal"))
    return months.join(normals, "month").select(
        "year", "month", "n_readings", "coldest", "median", "warmest", "normal",
        (F.col("median") - F.col("normal")).alias("departure"))


def place_readings(landed: DataFrame, archive: DataFrame) -> DataFrame:
    """``landed`` readings with their place among the ``archive``'s temperatures of the same month number.

    Adds ``n_archive``, how many there are, ``n_colder``, ``n_equal`` and
    ``record``: ``low`` or ``high`` where a reading lies beyond all of them.
    """
    known = archive.groupBy("month", "temp").agg(F.count("*").alias("n"))
    asked = landed.select("month", "temp", F.lit(0).cast("long").alias("n")).distinct()
    points = known.unionByName(asked).groupBy("month", "temp").agg(F.sum("n").alias("n_equal"))
    run = global_running_totals(points, ["month", "temp"], before={"_before": "n_equal"})
    months = run.groupBy("month").agg(F.min("_before").alias("_start"), F.sum("n_equal").alias("n_archive"))
    places = run.join(months, "month").select(
        "month", "temp", "n_archive", (F.col("_before") - F.col("_start")).alias("n_colder"), "n_equal")
    beyond = (F.col("n_archive") > 0) & (F.col("n_equal") == 0)
    record = F.when(beyond & (F.col("n_colder") == 0), "low").when(beyond & (F.col("n_colder") == F.col("n_archive")), "high")
    return landed.join(places, ["month", "temp"]).select(
        *landed.columns, "n_archive", "n_colder", "n_equal", record.alias("record"))


def monthly_trends(readings: DataFrame) -> DataFrame:
    """``(month, n_years, per_decade, n_rising, n_falling)``: how fast each month number warms or cools.

    A year's level is the mean of its temperatures.  ``per_decade`` is ten times
    the median slope between any two years, which a few odd years hardly move;
    null for a single year.  Only the levels, one a year, are paired.
    """
    levels = stored(readings.groupBy("month", "year").agg(F.avg("temp").alias("level")), "yearly-levels")
    later = levels.select("month", F.col("year").alias("_later"), F.col("level").alias("_level"))
    years = F.col("_later").cast("long") - F.col("year")
    slopes = levels.join(later, "month").where("year < _later").select(
        "month", ((F.col("_level") - F.col("level")) / years).alias("slope"))
    trends = slopes.groupBy("month").agg(
        (10 * F.median("slope")).alias("per_decade"), F.count_if(F.col("slope") > 0).alias("n_rising"),
        F.count_if(F.col("slope") < 0).alias("n_falling"))
    none = F.lit(0).cast("long")
    return levels.groupBy("month").agg(F.count("*").alias("n_years")).join(trends, "month", "left").select(
        "month", "n_years", "per_decade", F.coalesce("n_rising", none).alias("n_rising"),
        F.coalesce("n_falling", none).alias("n_falling"))


def _shares(counts: DataFrame, group: Sequence[str], name: str) -> DataFrame:
    """Add to ``(group..., value, n)`` how many of the group's values are less, at most as large, and there at all."""
    run = global_running_totals(counts, [*group, "value"], before={"_before": "n"})
    groups = run.groupBy(*group).agg(F.min("_before").alias("_start"), F.sum("n").alias(f"{name}_all"))
    below = F.col("_before") - F.col("_start")
    return run.join(groups, list(group)).select(
        *group, "value", below.alias(f"{name}_below"), (below + F.col("n")).alias(f"{name}_upto"), f"{name}_all")


def score_files(files: DataFrame, values: DataFrame) -> DataFrame:
    """``(table_name, path, n_values, distance)``: how unlike its table's other files each file's values are spread.

    ``files`` holds ``(table_name, path)`` and ``values`` one row for each value
    of a file.  ``distance`` is the two-sample Kolmogorov-Smirnov statistic of
    the file against the others together, null where either has no values.

    Between two of a file's own values its share stands still while the others'
    grows, so the distance is greatest at or just below one of its own values.
    Each file is therefore compared at these only, with running totals of its
    own counts and of the whole table's.
    """
    counts = stored(values.groupBy("table_name", "path", "value").agg(F.count("*").alias("n")), "file-values")
    own = _shares(counts, ["table_name", "path"], "own")
    whole = _shares(counts.groupBy("table_name", "value").agg(F.sum("n").alias("n")), ["table_name"], "whole")
    others = F.col("whole_all") - F.col("own_all")

    def apart(at: str) -> Column:
        return F.abs(F.col(f"own_{at}") / F.col("own_all") - (F.col(f"whole_{at}") - F.col(f"own_{at}")) / others)

    scores = own.join(whole, ["table_name", "value"]).groupBy("table_name", "path").agg(
        F.max("own_all").alias("n_values"),
        F.max(F.when(others > 0, F.greatest(apart("below"), apart("upto")))).alias("distance"))
    return files.distinct().join(scores, ["table_name", "path"], "left").select(
        "table_name", "path", F.coalesce("n_values", F.lit(0).cast("long")).alias("n_values"), "distance")
