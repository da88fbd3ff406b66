"""Typed table scans and result sinks."""

from convene.sources.tables import Tables, load_table, read_file_schema
from convene.sources.sinks import export_json, write_table, write_dated
from convene.sources.versions import latest_tables, publish_tables, published

__all__ = [
    "Tables", "load_table", "read_file_schema", "export_json", "write_table", "write_dated", "latest_tables",
    "publish_tables", "published",
]
