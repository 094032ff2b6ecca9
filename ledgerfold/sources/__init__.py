"""Readers and writers for Parquet inputs, XML and JSON files, and tables maintained by jobs."""
