"""Expressions that print keys, labels and folder names the way the jobs write them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Output folders are named 'mr-' plus the start time as year, month, day,
# hour (00-23), minute and second with no separators.
OUTPUT_DIR_PREFIX = "mr-"
_OUTPUT_DIR_STRFTIME = "%Y%m%d%H%M%S"


def year_month_label(year: Column | str, month: Column | str) -> Column:
    """``year-month`` in plain decimal without zero padding, e.g. ``2000-2``."""
    return F.concat_ws("-", _col(year).cast("string"), _col(month).cast("string"))


def utf16_sort_key(key: Column | str) -> Column:
    """A binary sort key that orders text by UTF-16 code units.

    Spark compares strings by UTF-8 bytes, i.e. by code point, which puts
    U+E000..U+FFFF before characters above U+FFFF.  Comparing the big-endian
    UTF-16 encoding byte by byte gives code-unit order instead, with a proper
    prefix first.
    """
    return F.encode(_col(key), "UTF-16BE")


def output_dir_name(started_at: Column | str) -> Column:
    """Folder name for a run that started at ``started_at`` (wall clock).

    Fractions of a second are dropped, never rounded.  The digits come from the
    printed time: formatting by a pattern would move a wall-clock time that the
    session's time zone skips.
    """
    to_second = F.substring(_col(started_at).cast("string"), 1, len("yyyy-MM-dd HH:mm:ss"))
    return F.concat(F.lit(OUTPUT_DIR_PREFIX), F.translate(to_second, "- :", ""))


def output_dir_name_now(now: datetime | None = None) -> str:
    """Folder name for a run starting now, from the local clock of the caller."""
    return OUTPUT_DIR_PREFIX + (now or datetime.now()).strftime(_OUTPUT_DIR_STRFTIME)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
