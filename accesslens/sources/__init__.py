"""Sources and sinks: typed file scans, the Parquet table store and JDBC."""

from accesslens.sources.files import (
    InputTables,
    SchemaMismatchError,
    read_typed,
    scan_catalog,
    scan_query_log,
    scan_stored_events,
    scan_stored_snapshot,
)
from accesslens.sources.store import TableStore

__all__ = [
    "InputTables",
    "SchemaMismatchError",
    "TableStore",
    "read_typed",
    "scan_catalog",
    "scan_query_log",
    "scan_stored_events",
    "scan_stored_snapshot",
]
