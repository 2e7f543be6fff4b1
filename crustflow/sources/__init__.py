"""Table schemas, raw-table readers and catalog writers."""

from crustflow.sources.catalog import (
    DEFAULT_NAMESPACE,
    ensure_namespace,
    replace_table,
    row_count_frame,
    table_location,
)
from crustflow.sources.schemas import RAW_SCHEMAS, RAW_TABLE_NAMES
from crustflow.sources.tables import RawTables, SchemaMismatch, read_raw, table_path

__all__ = [
    "DEFAULT_NAMESPACE",
    "RAW_SCHEMAS",
    "RAW_TABLE_NAMES",
    "RawTables",
    "SchemaMismatch",
    "ensure_namespace",
    "read_raw",
    "replace_table",
    "row_count_frame",
    "table_location",
    "table_path",
]
