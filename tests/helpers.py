"""Comparing a Spark result with a SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import os

import duckdb

TABLES = ("pair_lines", "token_lines", "reading_lines", "inbox_lines", "job_runs", "events")


def _norm(v):
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(x) for x in r) for r in res.fetchall()]


def spark_rows(df, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def same_rows(got: list[tuple], expected: list[tuple]) -> bool:
    return sorted(got, key=repr) == sorted(expected, key=repr)


def lines_df(spark, text: str, with_ids: bool = True):
    """A ``(line_id, line)`` DataFrame of a file's content, split as a line reader would."""
    import re

    parts = re.split(r"\r\n|\r|\n", text)
    if parts and parts[-1] == "":
        parts = parts[:-1]
    rows = [(i, p) for i, p in enumerate(parts)]
    df = spark.createDataFrame(rows, "line_id BIGINT, line STRING").repartition(3)
    return df if with_ids else df.select("line")
