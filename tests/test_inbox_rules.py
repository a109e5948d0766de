"""Validity rules of landed lines per job, on small invented inbox rows."""

from __future__ import annotations

import datetime

from groupsort.operators.validation import quarantine_inbox_lines, validate_inbox_lines
from groupsort.plans.inbox import inbox_sorted_values

T0 = datetime.datetime(2026, 1, 1, 12, 0, 0)

ROWS = [
    # line_id, job, line, valid
    (1, "int", "007 +5", True),
    (2, "int", "", True),
    (3, "int", "7", True),
    (4, "int", "7 2.5", False),
    (5, "int", "x 1", False),
    (6, "int", "1 2147483648", False),
    (7, "string", "anything", True),
    (8, "string", "k 1 junk", True),
    (9, "string", "k ٣", False),
    (10, "string", " \t ", True),
    (11, "temp", "2000\t02,3\t-4", True),
    (12, "temp", "", False),
    (13, "temp", "2000 02 -4", False),
    (14, "temp", "2000\t2\t-4 ", False),
    (15, None, "1 2", False),
    (16, "other", "1 2", False),
    (17, "temp", "2000\t2,x,y\t7\tnote", True),
]


def _inbox(spark, rows):
    data = [(i, job, "inbox/a.txt", line, T0 + datetime.timedelta(seconds=i)) for i, job, line, _ in rows]
    # Line 11 is delivered twice, the copy arriving much later.
    data.append((11, "temp", "inbox/a.txt", "2000\t02,3\t-4", T0 + datetime.timedelta(days=30)))
    return spark.createDataFrame(data, "line_id BIGINT, job STRING, path STRING, line STRING, received_at TIMESTAMP")


def test_validity(spark):
    got = {r["line_id"]: r["valid"] for r in validate_inbox_lines(_inbox(spark, ROWS)).collect()}
    assert got == {i: v for i, _, _, v in ROWS}


def test_quarantine_keeps_rejected_lines_unchanged(spark):
    got = sorted(tuple(r) for r in quarantine_inbox_lines(_inbox(spark, ROWS)).select("line_id", "job", "line").collect())
    assert got == sorted((i, j, line) for i, j, line, v in ROWS if not v)


def test_groups_of_valid_lines(spark):
    got = sorted(tuple(r) for r in inbox_sorted_values(_inbox(spark, ROWS)).collect())
    assert got == [
        ("int", "7", "0,5"),
        ("string", "anything", "0"),
        ("string", "k", "1"),
        ("temp", "2000-2", "-4,7"),
    ]
