"""Places, sizes and medians on small rows made up for the test."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from groupsort.functions.formatting import utf16_sort_key
from groupsort.operators import reports
from groupsort.operators.ingest import ingest_int_pairs
from groupsort.sources.tables import write_table
from helpers import lines_df


def test_a_hot_key_spans_files_that_ascend(spark, scratch, monkeypatch):
    monkeypatch.setattr(reports, "_PIECE", 50)
    hot = spark.range(2000).select(F.lit(7).alias("key"), (F.col("id") % 3).cast("int").alias("value"))
    few = spark.createDataFrame([(-5, 4), (-5, -4), (20, 0)], "key int, value int")
    write_table(reports.place_in_groups(hot.union(few)), f"{scratch}/placed")
    files = sorted(glob.glob(f"{scratch}/placed/part-*"))
    read = [[tuple(r) for r in spark.read.parquet(f).collect()] for f in files]
    assert sum(any(row[0] == 7 for row in rows) for rows in read) > 1
    values = sorted(i % 3 for i in range(2000))
    assert [row for rows in read for row in rows] == [
        (-5, 1, -4), (-5, 2, 4), *((7, i + 1, v) for i, v in enumerate(values)), (20, 1, 0)]


def test_text_keys_come_in_utf16_order(spark):
    pairs = spark.createDataFrame([("～", 1), ("\U0001F600", 2), ("a", 3), ("B", 4)], "key string, value int")
    rows = reports.place_in_groups(pairs, [utf16_sort_key("key")]).collect()
    assert [r.key for r in rows] == ["B", "a", "\U0001F600", "～"]


def test_a_malformed_line_leaves_no_finished_table(spark, scratch):
    with pytest.raises(Exception, match="malformed line 1: 2 x"):
        write_table(ingest_int_pairs(lines_df(spark, "1 1\n2 x\n")), f"{scratch}/pairs")
    assert not glob.glob(f"{scratch}/pairs/_SUCCESS")


def test_ingested_records_are_kept_as_a_table(spark, scratch):
    write_table(ingest_int_pairs(lines_df(spark, "007 +1\n\n7\n")), f"{scratch}/pairs")
    rows = spark.read.parquet(f"{scratch}/pairs").orderBy("line_id").collect()
    assert [tuple(r) for r in rows] == [(0, 7, 1), (2, 7, 0)]


def test_largest_groups_keep_ties(spark):
    rows = [("t", "a", 100), ("t", "b", -10), ("t", "c", 1), ("u", "c", 1)]
    got = reports.largest_groups(spark.createDataFrame(rows, "table_name string, key string, value int"), most=1)
    assert {tuple(r) for r in got.collect()} == {("t", "a", 1, 3, 1), ("t", "b", 1, 3, 1), ("u", "c", 1, 1, 1)}


def test_monthly_medians_keep_halves(spark):
    readings = spark.createDataFrame([(2000, 1, 1), (2000, 1, 2), (2001, 1, 9)], "year int, month int, temp int")
    got = {tuple(r) for r in reports.monthly_report(readings).collect()}
    assert got == {(2000, 1, 2, 1, 1.5, 2, 2.0, -0.5), (2001, 1, 1, 9, 9.0, 9, 2.0, 7.0)}


def test_records_lie_beyond_the_whole_archive(spark):
    kind = "year int, month int, temp int"
    archive = spark.createDataFrame([(2000, 1, 0), (2001, 1, 5), (2001, 1, 5)], kind)
    landed = spark.createDataFrame([(2026, 1, -1), (2026, 1, 0), (2026, 1, 5), (2026, 1, 6), (2026, 2, 6)], kind)
    got = {(r.month, r.temp): (r.n_archive, r.n_colder, r.n_equal, r.record)
           for r in reports.place_readings(landed, archive).collect()}
    assert got == {(1, -1): (3, 0, 0, "low"), (1, 0): (3, 0, 1, None), (1, 5): (3, 1, 2, None),
                   (1, 6): (3, 3, 0, "high"), (2, 6): (0, 0, 0, None)}
