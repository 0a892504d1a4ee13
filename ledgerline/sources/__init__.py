"""Readers and writers for the banking tables and request feeds."""

from ledgerline.sources.tables import Bank, read_bank, read_feed, read_table
from ledgerline.sources.writer import work_dir, write_table

__all__ = ["Bank", "read_bank", "read_feed", "read_table", "work_dir", "write_table"]
