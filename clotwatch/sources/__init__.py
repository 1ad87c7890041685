"""Declared source schemas, typed reads and report sinks."""

from clotwatch.sources.reader import Sources, live, read_table
from clotwatch.sources.schemas import SCHEMAS, TABLES

__all__ = ["SCHEMAS", "TABLES", "Sources", "live", "read_table"]
