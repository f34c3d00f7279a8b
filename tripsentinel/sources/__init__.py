"""Readers and writers: parquet tables, landing CSV lines, tab-separated exports."""
