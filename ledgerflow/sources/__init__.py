"""Readers and writers: service tables, replaceable tables, byte-exact files."""

from ledgerflow.sources.tables import TABLES, VersionedTable, read_table, replace_and_read

__all__ = ["TABLES", "VersionedTable", "read_table", "replace_and_read"]
