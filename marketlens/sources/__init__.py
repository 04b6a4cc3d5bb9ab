"""Readers and writers: named Parquet tables, all-text exports and stored results."""

from marketlens.sources.tables import read_table, require_columns
from marketlens.sources.text_exports import FILE_ORDER, read_text_export, with_file_order
from marketlens.sources.sinks import replace_table, write_csv
from marketlens.sources.csv import read_sentinel_csv, read_text_csv, read_typed_csv

__all__ = [
    "FILE_ORDER",
    "read_table",
    "read_sentinel_csv",
    "read_text_csv",
    "read_text_export",
    "read_typed_csv",
    "replace_table",
    "require_columns",
    "with_file_order",
    "write_csv",
]
