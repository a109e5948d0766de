"""Laws of the grouping jobs, checked on random small inputs against plain Python."""

from __future__ import annotations

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from groupsort.operators.grouping import group_sorted_values
from groupsort.operators.ordering import global_position
from groupsort.plans import jobs

INTS = st.integers(min_value=-(2**31), max_value=2**31 - 1)
SMALL = st.integers(min_value=-5, max_value=5)


def _spark_lines(spark, lines, partitions=3):
    rows = [(i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id BIGINT, line STRING").repartition(partitions)


def _expected_int_job(pairs):
    groups = {}
    for k, v in pairs:
        groups.setdefault(k, []).append(v)
    return [(k, ",".join(str(v) for v in sorted(vs))) for k, vs in sorted(groups.items())]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.one_of(SMALL, INTS), st.one_of(SMALL, INTS)), max_size=40),
       st.sampled_from(["{k} {v}", "{k:+d}\t{v}", " 0{k}  {v} x", "{k}"]))
def test_int_job_equals_brute_force(spark, pairs, shape):
    def render(k, v):
        if shape == " 0{k}  {v} x":
            sign = "-" if k < 0 else ""
            return f" {sign}0{abs(k)}  {v} x"
        return shape.format(k=k, v=v)

    lines = [render(k, v) for k, v in pairs]
    expected_pairs = [(k, 0 if shape == "{k}" else v) for k, v in pairs]
    got = [(r["key"], r["sorted_values"]) for r in jobs.job_int_key(_spark_lines(spark, lines)).collect()]
    assert got == _expected_int_job(expected_pairs)


@pytest.mark.parametrize("partitions", [1, 4, 32])
def test_same_result_for_any_partitioning_and_order(spark, partitions):
    rng = random.Random(7)
    pairs = [(rng.choice([0, 0, 0, 1, 2, 3, -4]), rng.randint(-50, 50)) for _ in range(500)]
    lines = [f"{k} {v}" for k, v in pairs]
    rng.shuffle(lines)
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = [tuple(r) for r in jobs.job_int_key(_spark_lines(spark, lines, partitions)).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == _expected_int_job(pairs)


def test_exploding_groups_gives_back_the_input(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 9), rng.randint(-3, 3)) for _ in range(400)] + [(5, None)]
    df = spark.createDataFrame(rows, "key INT, value INT")
    grouped = group_sorted_values(df, "key", "value").collect()
    back = sorted((r["key"], v) for r in grouped for v in r["sorted_values"])
    assert back == sorted((k, v) for k, v in rows if v is not None)
    for r in grouped:
        assert r["sorted_values"] == sorted(r["sorted_values"])
        assert r["n_values"] == len(r["sorted_values"])


def test_global_position_over_many_partitions(spark):
    rng = random.Random(11)
    keys = rng.sample(range(-10_000, 10_000), 3_000)
    df = spark.createDataFrame([(k, str(k)) for k in keys], "k INT, s STRING").repartition(13)
    got = {r["k"]: r["pos"] for r in global_position(df, ["k"], "pos").collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}


# Key characters mix ASCII case, digits, accents, no-break space, vertical tab,
# characters of U+E000..U+FFFF and characters above U+FFFF, whose UTF-16 order
# differs from code-point order.
KEY_CHARS = st.sampled_from(list("aAbB09é") + ["é", " ", "\u000b", "～", "",
                                                "\U0001F600", "\U00010000", "\"", ","])
KEYS = st.lists(KEY_CHARS, min_size=1, max_size=4).map("".join)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(KEYS, st.one_of(st.none(), SMALL, INTS)), max_size=30))
def test_string_job_equals_brute_force(spark, pairs):
    lines = [k if v is None else f"{k}\t{v:+d} extra" for k, v in pairs]
    groups = {}
    for k, v in pairs:
        groups.setdefault(k, []).append(0 if v is None else v)
    expected = [(k, ",".join(str(v) for v in sorted(vs)))
                for k, vs in sorted(groups.items(), key=lambda kv: kv[0].encode("utf-16-be"))]
    got = [(r["key"], r["sorted_values"]) for r in jobs.job_string_key(_spark_lines(spark, lines)).collect()]
    assert got == expected


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1990, 2001), st.integers(0, 13), st.one_of(SMALL, INTS),
                          st.sampled_from(["", ",17", ",3,x"]), st.booleans()), max_size=30))
def test_temperature_job_equals_brute_force(spark, readings):
    lines = [f"{y}\t{m:02d}{rest}\t{t}" + ("\tnote" if extra else "") for y, m, t, rest, extra in readings]
    groups = {}
    for y, m, t, _, _ in readings:
        groups.setdefault((y, m), []).append(t)
    expected = [(f"{y}-{m}", ",".join(str(t) for t in sorted(ts))) for (y, m), ts in sorted(groups.items())]
    got = [(r["year_month"], r["sorted_values"])
           for r in jobs.job_monthly_temperatures(_spark_lines(spark, lines)).collect()]
    assert got == expected


def test_global_running_totals_over_many_partitions(spark):
    from groupsort.operators.ordering import global_running_totals

    rng = random.Random(5)
    keys = rng.sample(range(100_000), 2_000)
    weights = {k: rng.randint(0, 9) for k in keys}
    df = spark.createDataFrame([(k, w) for k, w in weights.items()], "k INT, w BIGINT").repartition(9)
    out = global_running_totals(df, ["k"], before={"before": "w"}, through={"upto": "w"})
    got = {r["k"]: (r["before"], r["upto"]) for r in out.collect()}
    running, expected = 0, {}
    for k in sorted(keys):
        expected[k] = (running, running + weights[k])
        running += weights[k]
    assert got == expected


def test_cluster_sorted_keeps_groups_adjacent_and_splits_a_hot_group(spark):
    from groupsort.operators.ordering import cluster_sorted

    rng = random.Random(11)
    rows = []
    for i in range(3_000):
        # A third of the rows fall in one month; the rest spread over 40 months.
        month = (2000, 7) if i % 3 == 0 else (1990 + rng.randint(0, 3), rng.randint(1, 10))
        temp = rng.choice([-5, 0, 0, 12]) if i % 3 == 0 else rng.randint(-30, 40)
        rows.append((i, month[0], month[1], temp))
    df = spark.createDataFrame(rows, "line_id BIGINT, year INT, month INT, temp INT").repartition(7)
    out = cluster_sorted(df, ["year", "month"], ["temp"], tiebreak=["line_id"]).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("pos")
    )
    read = sorted(out.collect(), key=lambda r: r["pos"])
    assert sorted((r["line_id"], r["year"], r["month"], r["temp"]) for r in read) == sorted(rows)
    keys = [(r["year"], r["month"], r["temp"], r["line_id"]) for r in read]
    assert keys == sorted(keys)
    hot_parts = {r["part"] for r in read if (r["year"], r["month"]) == (2000, 7)}
    assert len(hot_parts) > 1


def test_cluster_readings_partitions_read_in_order(spark, sf001):
    from groupsort.plans import queries as q

    out = q.cluster_readings(spark, sf001).select(
        "*", F.monotonically_increasing_id().alias("pos")
    )
    read = [(r["year"], r["month"], r["temp"], r["line_id"]) for r in sorted(out.collect(), key=lambda r: r["pos"])]
    assert read == sorted(read)
    parsed = q.ingest_temperatures(spark, sf001).collect()
    assert sorted(read) == sorted((r["year"], r["month"], r["temp"], r["line_id"]) for r in parsed)
