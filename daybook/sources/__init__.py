"""Readers for the event logs and control tables."""

from daybook.sources.logs import (
    SchemaMismatch,
    read_feed,
    read_first_touch_archive,
    read_messages,
    read_report_deliveries,
    read_report_runs,
    read_table,
    table_path,
)

__all__ = [
    "SchemaMismatch",
    "read_feed",
    "read_first_touch_archive",
    "read_messages",
    "read_report_deliveries",
    "read_report_runs",
    "read_table",
    "table_path",
]
