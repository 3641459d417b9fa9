"""Structured Streaming jobs: bronze ingest, streaming silver deduplication and live hourly counts."""
