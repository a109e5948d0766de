"""Sources and sinks: landed text, Parquet tables, shared scratch storage."""

from groupsort.sources.storage import checkpoint_root, scratch_folder, stable
from groupsort.sources.tables import read_lines, read_table, write_table
from groupsort.sources.text import (
    key_value_lines,
    scan_text_lines,
    write_key_value_text,
    write_to_run_folder,
)

__all__ = [
    "checkpoint_root",
    "key_value_lines",
    "read_lines",
    "read_table",
    "scan_text_lines",
    "scratch_folder",
    "stable",
    "write_key_value_text",
    "write_table",
    "write_to_run_folder",
]
