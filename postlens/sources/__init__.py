"""Readers and writers: parquet tables, daily CSV dumps, vector sets and sinks."""
