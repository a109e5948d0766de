"""Merging and comparing the outputs of runs, on made-up results."""

import re

import pytest

from groupsort.plans.run_outputs import compare_results, merge_results, merge_run_outputs
from groupsort.sources.text import write_key_value_text

RUNS = {
    "a": [("9", "-1,2,2"), ("b,\"c\"", "7"), ("é", "0")],
    "b": [("9", "-5,2,2147483647"), ("09", "1"), ("​9", "3")],
    "c": [("9", "2")],
}


def _write(spark, root):
    for name, rows in RUNS.items():
        write_key_value_text(spark.createDataFrame(rows, "key string, list string"), "key", "list", f"{root}/{name}")


def test_outputs_merge_into_one_that_merges_again(spark, scratch):
    _write(spark, f"{scratch}/runs")
    expected = {"9": ("-5,-1,2,2,2,2,2147483647", 3), "b,\"c\"": ("7", 1), "é": ("0", 1), "09": ("1", 1), "​9": ("3", 1)}
    merged = merge_run_outputs(spark, f"{scratch}/runs", f"{scratch}/all")
    assert {r.key: (r.sorted_values, r.n_outputs) for r in merged.collect()} == expected
    assert merged.columns == ["key", "sorted_values", "n_outputs"]
    again = merge_run_outputs(spark, [f"{scratch}/all"], f"{scratch}/again")
    assert {r.key: (r.sorted_values, r.n_outputs) for r in again.collect()} == {k: (v, 1) for k, (v, _) in expected.items()}
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        merge_run_outputs(spark, f"{scratch}/runs", f"{scratch}/all")


def test_a_line_that_is_no_result_fails(spark, scratch):
    write_key_value_text(spark.createDataFrame([("k", "1,x")], "key string, list string"), "key", "list", f"{scratch}/bad")
    with pytest.raises(Exception, match="not a value of a result: x"):
        merge_run_outputs(spark, f"{scratch}/bad", f"{scratch}/out")


def test_differences_and_their_reverse(spark):
    schema = "job string, key string, sorted_values string"
    old = spark.createDataFrame([("int", "1", "1,2,2,3"), ("int", "2", "5"), ("int", "3", "4,4"), ("temp", "1", "9")], schema)
    new = spark.createDataFrame([("int", "1", "-7,2,3,3,3"), ("int", "2", "5"), ("int", "4", "8,8"), ("temp", "1", "9,10")], schema)
    expected = {
        ("int", "1"): ("changed", [1, 2], [-7, 3, 3]), ("int", "3"): ("removed", [4, 4], []),
        ("int", "4"): ("added", [], [8, 8]), ("temp", "1"): ("changed", [], [10]),
    }
    rows = lambda df: {(r.job, r.key): (r.change, r.only_old, r.only_new) for r in df.collect()}
    assert rows(compare_results(old, new)) == expected
    other = {"added": "removed", "removed": "added", "changed": "changed"}
    assert rows(compare_results(new, old)) == {k: (other[c], n, o) for k, (c, o, n) in expected.items()}
    assert rows(compare_results(old, old)) == rows(compare_results(old.limit(0), new.limit(0))) == {}


def test_keys_move_once_and_come_in_order(spark, capsys):
    keys = ["", "10", "9", "B", "a", "😀", "～"]  # by UTF-16 code units, the emoji comes before U+FF5E
    rows = [(key, values) for key in reversed(keys) for values in ("3,3", "-1")]
    merged = merge_results(spark.createDataFrame([*rows, ("no values", None), (None, "4")], "key string, sorted_values string"))
    merged.explain("formatted")
    moved = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: (\w+)partitioning", capsys.readouterr().out)
    assert [(re.sub(r"#\w+", "", columns), by) for columns, by in moved] == [
        ("key, value, count, sum", "hash"), ("key, v, n, outputs", "range")]
    assert list(map(tuple, merged.collect())) == [(None, "4", 1), *((key, "-1,3,3", 2) for key in keys)]
