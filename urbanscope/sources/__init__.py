"""Readers and writers: Parquet tables, saved API responses, CSV and JSON Lines."""
