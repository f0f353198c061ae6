"""Readers and writers: Parquet tables, CSV files and the session catalog."""

from shopfloor.sources.tables import (
    read_listings, read_order_lines, read_region_states, table_path)
from shopfloor.sources.text_types import infer_text_types, typed_listings

__all__ = [
    "infer_text_types", "read_listings", "read_order_lines",
    "read_region_states", "table_path", "typed_listings",
]
