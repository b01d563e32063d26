"""Readers: Parquet tables by name, text folders, caller collections and DB-API stores."""

from tally.sources.tables import ACCESS_LOG_SCHEMA, log_lines, read_table, table_path

__all__ = ["ACCESS_LOG_SCHEMA", "log_lines", "read_table", "table_path"]
