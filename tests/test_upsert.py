"""The daily merge: idempotent reruns, order independence, earlier merges left alone."""

from __future__ import annotations

import datetime

from groupsort.streaming.upsert import by_day, kept_table, merge_day, upsert_all_days

DAY1 = datetime.datetime(2026, 2, 1, 10, 0, 0)
DAY2 = datetime.datetime(2026, 2, 2, 23, 30, 0)
DAY3 = datetime.datetime(2026, 2, 3, 0, 15, 0)

# Invented landing rows: (line_id, job, line, received_at)
BATCHES = {
    "d1": [(1, "int", "1 5", DAY1), (2, "int", "2 -1", DAY1), (3, "int", "1 +3", DAY1), (4, "int", "bad 1", DAY1)],
    # Line 1 arrives again one day later: it still counts once, on day 1.
    "d2": [(1, "int", "1 5", DAY2), (5, "int", "01", DAY2), (6, "string", "1 9", DAY2), (7, "int", "", DAY2)],
    "d3": [(8, "int", "3 3", DAY3)],
}


def _df(spark, rows):
    return spark.createDataFrame(rows, "line_id BIGINT, job STRING, line STRING, received_at TIMESTAMP")


def _table(spark, root):
    return sorted(tuple(r) for r in kept_table(spark, root).collect())


EXPECTED = [
    (1, "0,3,5", datetime.date(2026, 2, 2)),
    (2, "-1", datetime.date(2026, 2, 1)),
    (3, "3", datetime.date(2026, 2, 3)),
]


def test_merge_in_order_and_rerun(spark, scratch):
    root = f"{scratch}/state"
    for name in ("d1", "d2", "d3"):
        merge_day(_df(spark, BATCHES[name]), root)
    assert _table(spark, root) == EXPECTED
    merge_day(_df(spark, BATCHES["d2"]), root)
    assert _table(spark, root) == EXPECTED


def test_merge_order_does_not_matter(spark, scratch):
    root = f"{scratch}/state"
    for name in ("d3", "d2", "d1", "d1"):
        merge_day(_df(spark, BATCHES[name]), root)
    assert _table(spark, root) == EXPECTED


def test_a_merge_leaves_earlier_ones_alone(spark, tmp_path):
    files = lambda: {f: f.stat().st_mtime_ns for f in tmp_path.rglob("*.parquet")}
    merge_day(_df(spark, BATCHES["d1"]), str(tmp_path))
    before = files()
    merge_day(_df(spark, BATCHES["d3"]), str(tmp_path))
    assert before.items() < files().items()


def test_all_days_at_once(spark):
    rows = [row for batch in BATCHES.values() for row in batch]
    undated = (9, "int", "4 4", None)
    got = sorted(tuple(r) for r in upsert_all_days(spark, _df(spark, [*rows, undated])).collect())
    assert got == [*EXPECTED, (4, "4", None)]


def test_days_hold_every_row_and_leave_the_landed_files_alone(spark, scratch):
    end = datetime.datetime(2026, 2, 1, 23, 59, 59, 999999)
    rows = [(1, "int", "1 5", DAY1), (1, "int", "1 5", DAY1), (2, None, None, end), (3, "int", "", DAY2), (4, "int", "4", None)]
    _df(spark, rows).write.parquet(f"{scratch}/landed")
    landed = spark.read.parquet(f"{scratch}/landed")
    days = list(by_day(landed))
    assert sorted(sorted(map(tuple, day.collect())) for day in days) == [rows[:3], rows[3:4], rows[4:]]
    assert all(day.schema == landed.schema for day in days)
    # A merge reads neither the landed files nor those of other days.
    files = [file for day in days for file in day.inputFiles()]
    assert len(files) == len(set(files)) and not set(files) & set(landed.inputFiles())
    assert list(by_day(landed.limit(0))) == []
