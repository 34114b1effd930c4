"""Readers and writers: Parquet tables, delimited exports, zip archives, reports and keyed tables."""
