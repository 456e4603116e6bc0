"""Readers and writers for CSV, Parquet, catalog tables and their metadata files."""
