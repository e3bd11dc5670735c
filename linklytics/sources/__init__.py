"""Typed scans of the service's tables and the sinks that write results."""

from linklytics.sources.schemas import SCHEMAS
from linklytics.sources.tables import read_table, read_tables, table_path

__all__ = ["SCHEMAS", "read_table", "read_tables", "table_path"]
