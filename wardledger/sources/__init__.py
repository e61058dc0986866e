"""Readers and writers for the source formats: Parquet extracts, JDBC, CSV and JSON Lines."""
