"""Column expressions shared by the operators."""

from groupsort.functions.parsing import (
    SEPARATOR_CHARS,
    STRICT_INT_PATTERN,
    TOKEN_PATTERN,
    has_token,
    month_part,
    strict_int,
    tab_fields,
    tokens,
)
from groupsort.functions.formatting import (
    output_dir_name,
    output_dir_name_now,
    utf16_sort_key,
    year_month_label,
)

__all__ = [
    "SEPARATOR_CHARS",
    "STRICT_INT_PATTERN",
    "TOKEN_PATTERN",
    "has_token",
    "month_part",
    "output_dir_name",
    "output_dir_name_now",
    "strict_int",
    "tab_fields",
    "tokens",
    "utf16_sort_key",
    "year_month_label",
]
