"""Readers of the betting database exports (Parquet, CSV, any Hadoop URI)."""

from slipwise.sources.csv import load_csv_exports, read_csv
from slipwise.sources.storage import configure_object_store
from slipwise.sources.tables import Exports, load_tables, read_table, register_tables, registered_row_counts

__all__ = [
    "Exports",
    "configure_object_store",
    "load_csv_exports",
    "load_tables",
    "read_csv",
    "read_table",
    "register_tables",
    "registered_row_counts",
]
