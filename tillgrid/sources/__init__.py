"""Readers and writers for Parquet inputs, CSV files, stored tables and intermediate results."""
