"""Text in and text out: line endings, the key-value writer and whole file-to-file runs.

Every file written here is small invented content made up for the test.
"""

from __future__ import annotations

import glob
import os

import pytest

from groupsort.functions.formatting import output_dir_name_now
from groupsort.plans import jobs
from groupsort.sources.text import scan_text_lines, write_key_value_text


def _write(path: str, content: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(content)


def _read_parts(folder: str) -> list[str]:
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8", newline="") as f:
            out.extend(f.read().split("\n")[:-1])
    return out


def test_scan_ends_lines_at_lf_cr_and_crlf(spark, scratch):
    _write(f"{scratch}/in/a.txt", "1 3\r\n1 2\r1 1\n7")
    _write(f"{scratch}/in/nested/b.txt", "8 8\n")
    rows = scan_text_lines(spark, f"{scratch}/in").collect()
    assert sorted(r["line"] for r in rows) == ["1 1", "1 2", "1 3", "7", "8 8"]
    assert all(r["path"].endswith((".txt",)) for r in rows)


def test_writer_refuses_an_existing_folder(spark, scratch):
    df = spark.createDataFrame([(1, "2")], "key INT, sorted_values STRING")
    write_key_value_text(df, "key", "sorted_values", f"{scratch}/out")
    with pytest.raises(Exception, match="already exists"):
        write_key_value_text(df, "key", "sorted_values", f"{scratch}/out")


def test_part_files_ascend_by_numeric_key(spark, scratch):
    # Keys chosen so that text order and numeric order differ.
    text = "".join(f"{k} {v}\n" for k in range(-300, 300, 7) for v in (3, -1))
    _write(f"{scratch}/in/pairs.txt", text)
    folder = jobs.run_job(spark, "int_key", f"{scratch}/in", f"{scratch}/results")
    assert os.path.basename(folder).startswith("mr-") and len(os.path.basename(folder)) == 17
    lines = _read_parts(folder)
    assert len(glob.glob(os.path.join(folder, "part-*"))) > 1
    keys = [int(line.split("\t")[0]) for line in lines]
    assert keys == sorted(keys) == list(range(-300, 300, 7))
    assert all(line.split("\t")[1] == "-1,3" for line in lines)


def test_string_output_is_unquoted_and_in_utf16_order(spark, scratch):
    _write(f"{scratch}/in/s.txt", 'a"b,c 2\n～ 1\n\U0001F600 2\nz 3\na"b,c 1\n')
    result = jobs.job_string_key(scan_text_lines(spark, f"{scratch}/in"))
    write_key_value_text(result, "key", "sorted_values", f"{scratch}/out")
    assert _read_parts(f"{scratch}/out") == ['a"b,c\t1,2', "z\t3", "\U0001F600\t2", "～\t1"]


def test_bad_line_commits_nothing(spark, scratch):
    _write(f"{scratch}/in/t.txt", "2000\t1,1\t5\n2000\t1,1\t 5\n")
    with pytest.raises(Exception, match="malformed"):
        jobs.run_job(spark, "monthly_temperatures", f"{scratch}/in", f"{scratch}/results")
    assert not glob.glob(f"{scratch}/results/mr-*/part-*")


def test_folder_name_format():
    import datetime

    assert output_dir_name_now(datetime.datetime(2026, 3, 5, 7, 8, 9, 999999)) == "mr-20260305070809"


def test_leading_byte_order_mark_is_dropped_by_the_scan(spark, scratch):
    _write(f"{scratch}/in/bom.txt", "﻿1 2\n1 1\n")
    result = jobs.job_int_key(scan_text_lines(spark, f"{scratch}/in"))
    assert [(r["key"], r["sorted_values"]) for r in result.collect()] == [(1, "1,2")]
