"""Plain SQL statements of what several queries return, for cross-checking.

Each ``sql/*.sql`` file states one query's result over the landed tables
(registered as views under their table names) in portable SQL, assuming the
input parses; tests run it on an independent SQL engine and compare.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The text of ``sql/<name>.sql``."""
    return resources.files("groupsort.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


# Which statement states each query's result.
STATEMENTS = {
    "job_int_key": "int_key_sorted_values",
    "job_string_key": "string_key_sorted_values",
    "job_monthly_temperatures": "monthly_sorted_temperatures",
    "ingest_int_pairs": "int_pair_records",
    "ingest_string_pairs": "string_pair_records",
    "ingest_temperatures": "temperature_records",
    "filter_blank_lines": "non_blank_pair_lines",
    "fill_missing_values": "key_only_lines",
    "label_year_month": "year_month_labels",
    "sort_by_int_keys": "int_pair_ranks",
    "sort_by_string_key": "string_key_ranks",
    "secondary_sort": "month_temperature_ranks",
    "cluster_readings": "temperature_records",
    "cluster_int_pairs": "int_key_value_places",
    "cluster_string_pairs": "string_key_value_places",
    "largest_groups": "longest_value_lists",
    "monthly_temperature_report": "monthly_departures",
    "place_landed_readings": "landed_reading_places",
    "monthly_temperature_trends": "monthly_slopes",
    "score_landed_files": "landed_file_distances",
    "trace_lines_to_runs": "first_runs_of_lines",
    "user_visit_paths": "user_visits",
    "group_sorted_values": "int_key_value_arrays",
    "group_sorted_temperatures": "monthly_temperature_arrays",
    "group_sorted_string_values": "string_key_value_arrays",
    "group_sorted_concat": "monthly_temperature_lists",
    "sink_key_value_text": "string_key_output_lines",
    "preflight_counts": "line_table_counts",
    "validate_inbox_lines": "inbox_line_validity",
    "quarantine_inbox_lines": "rejected_inbox_lines",
    "inbox_sorted_values": "inbox_groups",
    "name_output_folders": "run_output_folders",
    "upsert_sorted_values": "kept_int_key_values",
    "stream_inbox_sorted_values": "inbox_groups",
    "stream_quarantine": "rejected_inbox_lines",
}
