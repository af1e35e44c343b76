"""Readers and writers for CSV source files, Parquet tables, versioned table stores and databases."""
