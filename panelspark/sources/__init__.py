"""Readers and writers: CSV and Parquet files, named tables, versioned tables."""
