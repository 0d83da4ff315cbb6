"""Readers and writers for CSV exports, Parquet datasets, versioned stores and JDBC databases."""
