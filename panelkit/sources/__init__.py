"""Readers and writers: project tables, delimited exports, workbooks and result sinks."""

from panelkit.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
