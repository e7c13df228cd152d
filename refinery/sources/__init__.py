"""Readers and writers: CSV exports, staged Parquet and their sinks."""

from refinery.sources.csv import (
    land_all_exports,
    land_exports,
    land_joined_exports,
    read_csv_by_header,
    read_csv_typed,
    read_landed_exports,
)
from refinery.sources.sinks import (
    write_csv_plain,
    write_csv_quoted,
    write_parquet,
    write_parquet_single_file,
)
from refinery.sources.tables import read_parquet_glob, read_table

__all__ = [
    "land_all_exports",
    "land_exports",
    "land_joined_exports",
    "read_csv_by_header",
    "read_csv_typed",
    "read_landed_exports",
    "read_parquet_glob",
    "read_table",
    "write_csv_plain",
    "write_csv_quoted",
    "write_parquet",
    "write_parquet_single_file",
]
