"""Table schemas, readers and writers."""

from supplyscope.sources.io import (
    coerce_dates,
    conform,
    export_tables_csv,
    load_procurement_tables,
    read_csv_table,
    read_table,
    read_tables,
    sql_query,
    store_tables,
    table_path,
    write_csv,
)
from supplyscope.sources.schemas import SCHEMAS, TABLES, key_of

__all__ = [
    "SCHEMAS",
    "TABLES",
    "coerce_dates",
    "conform",
    "export_tables_csv",
    "key_of",
    "load_procurement_tables",
    "read_csv_table",
    "read_table",
    "read_tables",
    "sql_query",
    "store_tables",
    "table_path",
    "write_csv",
]
