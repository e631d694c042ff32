"""Reading the input tables and classifying the entries of the data folder."""

from tripflow.sources.tables import RawTables, load_raw_tables, read_table
from tripflow.sources.listing import (
    require_valid_headers,
    scan_seasons,
    validate_source_headers,
)

__all__ = [
    "RawTables",
    "load_raw_tables",
    "read_table",
    "require_valid_headers",
    "scan_seasons",
    "validate_source_headers",
]
