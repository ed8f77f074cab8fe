"""Readers and writers: stored tables, feed page bodies, CSV text and files."""

from vulnscope.sources.tables import (
    conform_records,
    read_feed_pages,
    read_records,
    read_shard_files,
    read_table,
    read_web_requests,
    table_path,
)

__all__ = [
    "conform_records",
    "read_feed_pages",
    "read_records",
    "read_shard_files",
    "read_table",
    "read_web_requests",
    "table_path",
]
