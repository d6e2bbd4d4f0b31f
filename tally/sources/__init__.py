"""Readers: Parquet tables, text files, record topics and message streams."""

from tally.sources.tables import (
    read_table, read_table_stream, table_schema, with_arrival_position,
    read_text_lines, create_rows,
)

__all__ = ["read_table", "read_table_stream", "table_schema", "with_arrival_position",
           "read_text_lines", "create_rows"]
