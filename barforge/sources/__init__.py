"""Explicit schemas and readers for the stored tables and landed feeds."""

from barforge.sources.schemas import SCHEMAS
from barforge.sources.tables import read_table, stream_table, table_path

__all__ = ["SCHEMAS", "read_table", "stream_table", "table_path"]
