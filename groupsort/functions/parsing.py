"""Parsing expressions for the raw landed lines.

These are built-in Spark SQL expressions only, so parsing is fused into
whole-stage generated code and no row ever goes through a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that separate tokens: space, tab, line feed, carriage return
# and form feed.  Every other character (no-break space and vertical tab
# included) belongs to a token.
SEPARATOR_CHARS = " \t\n\r\f"

# A token is a maximal run of non-separator characters.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# A strict integer is an optional sign followed by ASCII digits only; leading
# zeros are allowed.  \A and \z anchor the whole text (``$`` would also match
# before a trailing line break).  The 32-bit range is enforced by the cast.
STRICT_INT_PATTERN = r"\A[+-]?[0-9]+\z"


def tokens(line: Column | str) -> Column:
    """All tokens of a line, in order, as ``ARRAY<STRING>``."""
    return F.regexp_extract_all(_col(line), F.lit(TOKEN_PATTERN), 0)


def has_token(line: Column | str) -> Column:
    """True when the line holds at least one token."""
    return _col(line).rlike(TOKEN_PATTERN)


def strict_int(text: Column | str) -> Column:
    """Parse a strict 32-bit integer; NULL when the text is not one.

    Spark's own cast would accept surrounding whitespace and decimals, so the
    text must first match the strict pattern.  ``try_cast`` then yields NULL on
    overflow instead of raising.
    """
    c = _col(text)
    return F.when(c.rlike(STRICT_INT_PATTERN), c.try_cast("int"))


def tab_fields(line: Column | str) -> Column:
    """Split a line at every tab, keeping empty fields (also trailing ones)."""
    return F.split(_col(line), "\t", -1)


def month_part(field: Column | str) -> Column:
    """The month field up to its first comma (``"02,17"`` gives ``"02"``)."""
    return F.substring_index(_col(field), ",", 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
