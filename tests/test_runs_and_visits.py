"""First runs of lines, visits, alike spellings, file distances and trends on small rows made up for the test."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from groupsort.operators.ingest import ingest_string_pairs
from groupsort.operators.reports import monthly_trends, score_files
from groupsort.operators.spellings import rejoin_split_groups
from groupsort.operators.visits import user_visits
from groupsort.plans.runs import trace_lines_to_runs
from helpers import lines_df

START = datetime(2026, 3, 29, 0, 30)


def after(**time) -> datetime:
    return START + timedelta(**time)


def test_first_successful_run_of_each_line(spark):
    lines = [(1, "int", after()), (1, "int", after(hours=9)), (2, "int", after(hours=2)), (3, "int", after(hours=4)),
             (4, "temp", after()), (5, None, after()), (6, "other", after()), (7, "int", after(hours=2, microseconds=1))]
    runs = [(10, "int_key", after(hours=1), "error"), (11, "int_key", after(hours=1), None),
            (13, "int_key", after(hours=2), "ok"), (12, "int_key", after(hours=2), "ok"), (12, "int_key", after(hours=2), "ok"),
            (14, "int_key", after(hours=2), "error"), (15, "int_key", after(hours=3), "ok"), (16, "int_key", after(hours=5), "error"),
            (17, "string_key", after(hours=1), "ok"), (18, "copy", after(hours=1), "ok")]
    inbox = spark.createDataFrame(lines, "line_id long, job string, received_at timestamp_ntz")
    inbox = inbox.withColumn("received_at", inbox.received_at.cast("timestamp"))
    runs = spark.createDataFrame(runs, "run_id long, job string, started_at timestamp_ntz, status string")
    want = {(1, 12, 7200, 2), (2, 12, 0, 0), (3, None, None, 1), (4, None, None, 0), (5, None, None, 0),
            (6, None, None, 0), (7, 15, 3599, 0)}
    assert {tuple(r) for r in trace_lines_to_runs(inbox, runs).collect()} == want
    assert trace_lines_to_runs(inbox, runs.limit(0)).where("run_id IS NULL AND n_not_ok = 0").count() == 7
    assert trace_lines_to_runs(inbox.limit(0), runs).count() == 0


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_visits_end_after_more_than_a_day(spark, zone):
    rows = [(1, after(), 7, "view"), (2, after(hours=24), 7, None), (2, after(hours=24), 7, "buy"), (2, after(hours=24), 7, "buy"),
            (3, after(hours=48, microseconds=1), 7, "view"), (4, after(), 8, None), (5, None, 8, "view"), (6, after(), None, "view")]
    kept = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        events = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, user_id long, event_type string")
        got = {(r.user_id, r.visit): (r.started_at, r.ended_at, r.n_events, r.path) for r in user_visits(events).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", kept)
    last = after(hours=48, microseconds=1)
    assert got == {
        (7, 1): (after(), after(hours=24), 3, ["view", None, "buy"]), (7, 2): (last, last, 1, ["view"]),
        (8, 1): (after(), after(), 1, [None])}


def test_alike_spellings_are_joined(spark):
    text = ("b 3\nB 1\nB\nstraße 5\nSTRASSE 4\n9 1\n09 1\n\ncafe\u0301 2\ncafé -7\nCAFÉ 2\nCAFÉ 2 x\n"
            "zero\u200bwidth 1\nzerowidth 1\n\ufb01 1\nFI 10\nalone 1\nalone 2\n\uff5ea 1\n~A 2\n")
    got = {r.key: (r.spellings, r.sorted_values) for r in rejoin_split_groups(ingest_string_pairs(lines_df(spark, text))).collect()}
    assert got == {
        "B": (["B", "b"], "0,1,3"), "STRASSE": (["STRASSE", "straße"], "4,5"), "CAFÉ": (["CAFÉ", "cafe\u0301", "café"], "-7,2,2,2"),
        "zerowidth": (["zerowidth", "zero\u200bwidth"], "1,1"), "FI": (["FI", "\ufb01"], "1,10"), "~A": (["~A", "\uff5ea"], "1,2")}
    with pytest.raises(Exception, match="malformed line 1: lonely x"):
        rejoin_split_groups(ingest_string_pairs(lines_df(spark, "a 1\nlonely x\n"))).collect()


def test_distances_equal_a_comparison_at_every_number(spark):
    pick = random.Random(3)
    values = [("t", path, pick.randint(low, low + 9)) for path, low in (("a", 0), ("b", 4), ("c", -3)) for _ in range(40)]
    values += [("u", "a", 1)]
    files = {(t, p) for t, p, _ in values} | {("t", "empty"), ("u", "empty")}
    got = {(r.table_name, r.path): (r.n_values, r.distance) for r in score_files(
        spark.createDataFrame([*files, ("t", "a")], "table_name string, path string"),
        spark.createDataFrame(values, "table_name string, path string, value int")).collect()}
    share = lambda side, x: sum(v <= x for v in side) / len(side)
    want = {}
    for t, p in files:
        own = [v for u, q, v in values if (u, q) == (t, p)]
        others = [v for u, q, v in values if u == t and q != p]
        gap = max(abs(share(own, x) - share(others, x)) for x in range(-9, 20)) if own and others else None
        want[t, p] = (len(own), gap and pytest.approx(gap))
    assert got == want


def test_trends_are_median_slopes(spark):
    readings = [(2000, 1, 0), (2000, 1, 2), (2010, 1, 3), (2020, 1, 3), (2005, 13, 4), (2005, 13, 9)]
    got = {tuple(r) for r in monthly_trends(spark.createDataFrame(readings, "year int, month int, temp int")).collect()}
    assert got == {(1, 3, 1.0, 2, 0), (13, 1, None, 0, 0)}
