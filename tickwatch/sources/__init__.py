"""Readers and writers: parquet tables, message logs (batch and stream), text and file sinks."""

from tickwatch.sources.tables import read_table, read_stream_table, table_path

__all__ = [
    "read_table",
    "read_stream_table",
    "table_path",
]
