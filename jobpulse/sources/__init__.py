"""Readers and writers at the edges: Parquet tables, JDBC, raw files."""
