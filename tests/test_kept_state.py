"""Compaction and withdrawal of kept state, on made-up landed lines."""

import datetime

import pytest
from pyspark.sql.types import StructType

from groupsort.sources import appended
from groupsort.sources.appended import append_rows, appended_rows, compact_rows, replaced_writes
from groupsort.streaming.inbox_stream import compact_state, merge_inbox_batch, stream_groups, stream_quarantine, withdraw_files
from groupsort.streaming.upsert import compact_table, kept_table, merge_day

SCHEMA = StructType().add("id", "long").add("path", "string")


def _ids(spark, root):
    return sorted(r.id for r in appended_rows(spark, root, SCHEMA).distinct().collect())


def _add(spark, root, *ids):
    append_rows(spark.createDataFrame([(i, f"p{i % 3}") for i in ids], SCHEMA), root)


def test_compaction_leaves_one_write(spark, scratch):
    assert compact_rows(spark, scratch, SCHEMA) == 0 and _ids(spark, scratch) == []
    for n in range(5):
        _add(spark, scratch, n, n + 1)
    assert compact_rows(spark, scratch, SCHEMA) == 5
    assert _ids(spark, scratch) == [0, 1, 2, 3, 4, 5]
    assert appended_rows(spark, scratch, SCHEMA).count() == 6
    assert len(appended_rows(spark, scratch, SCHEMA).inputFiles()) > 0 and len(replaced_writes(spark, scratch)) == 5
    assert compact_rows(spark, scratch, SCHEMA) == 0
    _add(spark, scratch, 9)
    assert compact_rows(spark, scratch, SCHEMA) == 2
    assert _ids(spark, scratch) == [0, 1, 2, 3, 4, 5, 9]


@pytest.mark.parametrize("interrupted", [True, False])
def test_a_write_beside_a_compaction_stays(spark, scratch, monkeypatch, interrupted):
    for n in range(3):
        _add(spark, scratch, n)

    def note(df, root):  # called when the compacted rows are written, but not yet the note
        _add(spark, scratch, 7)
        if interrupted:
            raise InterruptedError
        append_rows(df, root)

    monkeypatch.setattr(appended, "append_rows", note)
    if interrupted:
        with pytest.raises(InterruptedError):
            compact_rows(spark, scratch, SCHEMA)
    else:
        compact_rows(spark, scratch, SCHEMA)
    assert _ids(spark, scratch) == [0, 1, 2, 7]
    monkeypatch.undo()
    compact_rows(spark, scratch, SCHEMA)
    assert _ids(spark, scratch) == [0, 1, 2, 7]


def test_withdrawn_files_leave_no_trace(spark, scratch):
    at = datetime.datetime(2026, 3, 1)
    rows = [(1, "int", "a", "1 5", at), (2, "int", "b", "1 4", at), (3, "int", "b", "2 4", at), (4, "int", "b", "x", at),
            (5, "string", "a", "k 1", at), (6, "temp", None, "2000\t1\t3", at), (7, "int", "a", "y", at)]
    for row in rows:
        merge_inbox_batch(spark.createDataFrame([row], "line_id long, job string, path string, line string, received_at timestamp"), scratch)
    result = lambda: (sorted(map(tuple, stream_groups(spark, scratch).collect())),
                      sorted(r.line_id for r in stream_quarantine(spark, scratch).collect()))
    assert result()[0][0] == ("int", "1", "4,5") and result()[1] == [4, 7]
    expected = ([("int", "1", "5"), ("string", "k", "1"), ("temp", "2000-1", "3")], [7])
    files = spark.createDataFrame([("b",), (None,)], "path string")
    for _ in range(2):
        withdraw_files(files, scratch)
        assert result() == expected
        compact_state(spark, scratch)
        assert result() == expected
    gone = replaced_writes(spark, f"{scratch}/records")
    left = spark.read.parquet(f"{scratch}/records")
    assert left.where(~left["write"].isin(gone)).where("path = 'b'").count() == 0


def test_the_daily_table_reads_the_same(spark, scratch):
    for day in range(1, 5):
        merge_day(spark.createDataFrame([(day, "int", f"{day % 2} {day}", datetime.datetime(2026, 1, day))],
                                        "line_id long, job string, line string, received_at timestamp"), scratch)
    before = sorted(map(tuple, kept_table(spark, scratch).collect()))
    compact_table(spark, scratch)
    assert sorted(map(tuple, kept_table(spark, scratch).collect())) == before and len(before) == 2
