"""Readers and writers for the landed exports, stage tables and models."""

from . import schemas
from .csv_files import csv_rows, parse_csv_files, read_csv_export
from .tables import (
    read_export,
    read_json_records,
    read_parquet,
    table_path,
    write_table,
)

from .workbooks import parse_workbooks, read_workbooks

__all__ = [
    "parse_workbooks", "read_workbooks",
    "schemas", "csv_rows", "parse_csv_files", "read_csv_export", "read_export", "read_json_records",
    "read_parquet", "table_path", "write_table",
]
