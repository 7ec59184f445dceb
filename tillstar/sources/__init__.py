"""Readers and writers: Parquet inputs, CSV, JSON, PDF, HTTP, databases and the warehouse."""
