"""Readers for the feed and the layered tables, in batch and as streams."""

from fraudlake.sources.tables import (
    read_envelope,
    read_envelope_stream,
    read_table,
    table_glob,
    table_path,
    with_publish_date,
)

__all__ = ["read_envelope", "read_envelope_stream", "read_table", "table_glob", "table_path", "with_publish_date"]
