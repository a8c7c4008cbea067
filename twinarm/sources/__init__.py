"""Readers and writers for Parquet inputs, CSV exports, catalog tables and SQL databases."""
