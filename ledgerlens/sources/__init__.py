"""Readers and writers for the bank tables."""

from ledgerlens.sources.tables import read_stream, read_table, read_tables, stream_table

__all__ = ["read_stream", "read_table", "read_tables", "stream_table"]
