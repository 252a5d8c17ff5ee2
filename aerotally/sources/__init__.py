"""Inputs and outputs: table readers and the message-topic source/sink."""

from aerotally.sources.tables import TABLES, read_table

__all__ = ["TABLES", "read_table"]
