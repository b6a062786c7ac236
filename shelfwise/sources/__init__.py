"""Readers and writers: Parquet tables, JDBC, CSV, JSON and published tables."""
