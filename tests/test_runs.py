"""Run folder names: truncation to the second and clashes between runs."""

from __future__ import annotations

import datetime

from groupsort.plans.runs import name_output_folders


def test_names_and_clashes(spark):
    ts = datetime.datetime
    # Invented run log rows.
    rows = [
        (1, ts(2026, 3, 5, 7, 8, 9, 999000)),
        (1, ts(2026, 3, 5, 7, 8, 9, 999000)),  # a logged copy of run 1
        (2, ts(2026, 3, 5, 7, 8, 9, 0)),
        (3, ts(2026, 3, 5, 7, 8, 10, 1)),
        (4, ts(999, 1, 2, 23, 0, 0)),
    ]
    df = spark.createDataFrame(rows, "run_id BIGINT, started_at TIMESTAMP_NTZ")
    got = sorted(tuple(r) for r in name_output_folders(df).collect())
    assert got == [
        (1, "mr-20260305070809", True),
        (2, "mr-20260305070809", True),
        (3, "mr-20260305070810", False),
        (4, "mr-09990102230000", False),
    ]
