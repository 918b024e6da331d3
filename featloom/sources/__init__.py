"""Readers and writers."""

from featloom.sources.tables import read_table, TABLE_SCHEMAS

__all__ = ["read_table", "TABLE_SCHEMAS"]
