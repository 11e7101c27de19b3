"""Readers of the landed files and sinks of the load's tables."""

from clickmill.sources.readers import read_by_format, read_csv_inferred, read_declared, read_table_contract

__all__ = [
    "read_by_format",
    "read_csv_inferred",
    "read_declared",
    "read_table_contract",
]
