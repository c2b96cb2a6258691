"""Incremental jobs on Structured Streaming: running station averages,
continuous ingest of nearby-search pages and upserts into the venue table."""
