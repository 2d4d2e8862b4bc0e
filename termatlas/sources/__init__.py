"""Readers and writers: Parquet inputs, CSV, GeoJSON, stored tables and SQL databases."""
