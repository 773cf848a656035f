"""Readers and writers."""

from tessera.sources.files import (
    range_table,
    inline_table,
    read_csv_declared,
    read_csv_inferred,
    read_csv_strings,
    read_json_inferred,
    read_lines,
    read_table,
    read_text_records,
    write_csv,
)

__all__ = [
    "inline_table",
    "range_table",
    "read_csv_declared",
    "read_csv_inferred",
    "read_csv_strings",
    "read_json_inferred",
    "read_lines",
    "read_table",
    "read_text_records",
    "write_csv",
]
