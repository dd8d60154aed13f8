"""Readers for the raw tables, with declared schemas."""

from tallystream.sources.tables import SCHEMAS, read_table, stream_table

__all__ = ["SCHEMAS", "read_table", "stream_table"]
