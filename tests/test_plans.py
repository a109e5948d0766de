"""Physical plans: pruned scans, no Python in the hot path, one tokenizer call per line."""

from __future__ import annotations

import re

import pytest

from groupsort.plans import queries as q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


JOBS = [q.job_int_key, q.job_string_key, q.job_monthly_temperatures, q.inbox_sorted_values,
        q.validate_inbox_lines, q.preflight_counts, q.group_sorted_values]


@pytest.mark.parametrize("build", JOBS, ids=[b.__name__ for b in JOBS])
def test_no_python_evaluation(spark, sf001, build):
    plan = _plan(build(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_scan_reads_only_the_line_columns(spark, sf001):
    plan = _plan(q.job_int_key(spark, sf001))
    assert "ReadSchema: struct<line_id:bigint,line:string>" in plan or "struct<line_id:bigint,line:string>" in plan
    assert "path" not in plan.split("ReadSchema")[1].split("\n")[0]


@pytest.mark.parametrize("build", [q.job_int_key, q.job_string_key, q.inbox_sorted_values,
                                   q.quarantine_inbox_lines, q.fill_missing_values])
def test_tokenizer_not_repeated_in_filters(spark, sf001, build):
    optimized = _optimized(build(spark, sf001))
    for line in optimized.split("\n"):
        if "Filter" in line:
            assert "regexp_extract_all" not in line


def _exchanges(plan: str) -> list[str]:
    return re.findall(r"(hashpartitioning\([^)]*\)|rangepartitioning\([^)]*\)|SinglePartition)", plan)


def test_grouping_spreads_hot_keys_before_collecting(spark, sf001):
    exchanges = _exchanges(_plan(q.job_int_key(spark, sf001)))
    # Listed from the top of the plan: the key order of the compact counts,
    # which also clusters each key for the per-key lists, then the
    # (key, value) counts, hashed on both so a hot key spreads out.
    assert [e.split("(")[0] for e in exchanges] == ["rangepartitioning", "hashpartitioning"]
    assert re.match(r"rangepartitioning\(_order0#\d+ ASC", exchanges[0])
    assert re.match(r"hashpartitioning\(key#\d+, value#\d+", exchanges[1])


def test_global_rank_gathers_only_partition_sizes(spark, sf001):
    df = q.sort_by_int_keys(spark, sf001)
    plan = _plan(df)
    # The one single-partition step is the running sum over one row per partition.
    assert _exchanges(plan).count("SinglePartition") == 1
    assert "BroadcastExchange" in plan and "_part" in plan
