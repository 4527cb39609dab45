"""Readers and writers: Parquet tables with declared schemas and headed CSV."""
