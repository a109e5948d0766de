"""Hand-written file contents for the three jobs, compared line by line in order.

All inputs are small invented files; ``None`` as the expected output means
the job must fail.
"""

from __future__ import annotations

import pytest

from helpers import lines_df
from groupsort.plans import jobs

CASES = [
    ("int", "numeric order, duplicates kept", "20 21\n3 10\n3 9\n20 -4\n3 9\n-1 5\n100 1\n",
     ["-1\t5", "3\t9,9,10", "20\t-4,21", "100\t1"]),
    ("int", "blank lines, default 0, extra tokens", "\n \t\f\n7\n\t7   -2 junk\n7\f3\n", ["7\t-2,0,3"]),
    ("int", "signs and leading zeros", "007 +5\n+7 -0\n7 01\n", ["7\t0,1,5"]),
    ("int", "int32 limits", "1 2147483647\n1 -2147483648\n1 0\n", ["1\t-2147483648,0,2147483647"]),
    ("int", "CRLF, CR, no final newline", "1 3\r\n1 2\r1 1", ["1\t1,2,3"]),
    ("int", "empty file", "", []),
    ("int", "text key", "a 1\n", None),
    ("int", "one decimal among good rows", "1 1\n1 2.0\n", None),
    ("int", "overflow", "1 2147483648\n", None),
    ("int", "comma is not a delimiter", "1,2\n", None),
    ("int", "ASCII digits only", "1 \u0663\n", None),
    ("int", "vertical tab is not a separator", "1\u000b2 3\n", None),
    ("string", "case-sensitive keys", "b 10\na 3\nB 1\nb 9\nab 2\na 3\n", ["B\t1", "a\t3,3", "ab\t2", "b\t9,10"]),
    ("string", "digit keys stay text", "9 1\n10 1\n09 1\n", ["09\t1", "10\t1", "9\t1"]),
    ("string", "blank line, default 0, extra tokens", "x\n\n  x\t-1 y z\n", ["x\t-1,0"]),
    ("string", "nothing is quoted", 'a"b,c 2\na"b,c 1\n', ['a"b,c\t1,2']),
    ("string", "VT and NBSP are not delimiters", "a\u00a0b 2\na\u000bb 1\n", ["a\u000bb\t1", "a\u00a0b\t2"]),
    ("string", "UTF-16 key order", "\uff5e 1\n\U0001F600 2\nz 3\n", ["z\t3", "\U0001F600\t2", "\uff5e\t1"]),
    ("string", "look-alikes of null are keys", "null 1\nNaN 2\n\\N 3\n", ["NaN\t2", "\\N\t3", "null\t1"]),
    ("string", "composed and decomposed accents differ", "\u00e9 1\ne\u0301 2\n", ["e\u0301\t2", "\u00e9\t1"]),
    ("string", "bad value is not defaulted", "new york 5\n", None),
    ("string", "no comparator overflow", "k 2147483647\nk -2\n", ["k\t-2,2147483647"]),
    ("temp", "month 2 before month 10",
     "2000\t10,1\t7\n2000\t02,9\t-3\n1999\t12,31\t0\n2000\t2,1\t-11\n2000\t10,2\t7\n2001\t2,1\t4\n",
     ["1999-12\t0", "2000-2\t-11,-3", "2000-10\t7,7", "2001-2\t4"]),
    ("temp", "optional suffix, extra field, no calendar check", "2000\t13\t5\n2000\t13,x,y\t4\tnote\n",
     ["2000-13\t4,5"]),
    ("temp", "signs and zeros print plainly", "+2000\t-0\t+07\n2000\t0,1\t-0\n", ["2000-0\t0,7"]),
    ("temp", "blank line", "2000\t1,1\t5\n\n", None),
    ("temp", "missing temp", "2000\t1,1\n", None),
    ("temp", "empty temp", "2000\t1,1\t\n", None),
    ("temp", "empty month", "2000\t,1\t5\n", None),
    ("temp", "padded number", "2000\t1,1\t 5\n", None),
    ("temp", "spaces instead of tabs", "2000 1,1 5\n", None),
]

_BUILD = {
    "int": (jobs.job_int_key, "key"),
    "string": (jobs.job_string_key, "key"),
    "temp": (jobs.job_monthly_temperatures, "year_month"),
}


def _run(spark, job, text):
    build, key = _BUILD[job]
    return [f"{r[key]}\t{r['sorted_values']}" for r in build(lines_df(spark, text)).collect()]


@pytest.mark.parametrize("job,case,text,expected", CASES, ids=[c[1] for c in CASES])
def test_case(spark, job, case, text, expected):
    if expected is None:
        with pytest.raises(Exception, match="malformed"):
            _run(spark, job, text)
    else:
        assert _run(spark, job, text) == expected


def test_failure_names_the_line(spark):
    with pytest.raises(Exception) as err:
        _run(spark, "int", "1 1\n2 x7\n3 3\n")
    assert "line 1: 2 x7" in str(err.value)


@pytest.mark.parametrize("ingest_name,text", [
    ("ingest_int_pairs", "1 1\n1 x\n"),
    ("ingest_string_pairs", "k 1\nk 1.5\n"),
    ("ingest_temperatures", "2000\t1\t5\n2000\t1\n"),
])
def test_a_bare_count_still_checks_every_line(spark, ingest_name, text):
    from groupsort.operators import ingest

    with pytest.raises(Exception, match="malformed"):
        getattr(ingest, ingest_name)(lines_df(spark, text)).count()
