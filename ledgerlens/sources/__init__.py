"""Readers and writers: landed Parquet tables, raw CSV exports, delivered
export lines and stored result files."""
