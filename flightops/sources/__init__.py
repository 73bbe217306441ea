"""Reading and writing the tables the jobs use."""

from flightops.sources.tables import (
    FLIGHT_COLUMNS,
    read_table,
    require_columns,
    scan_limit,
    scan_table,
    table_from_folder,
)

__all__ = [
    "FLIGHT_COLUMNS",
    "read_table",
    "require_columns",
    "scan_limit",
    "scan_table",
    "table_from_folder",
]
