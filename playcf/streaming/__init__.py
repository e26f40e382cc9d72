"""Structured Streaming jobs: usage ingestion, daily totals, store merging, refresh."""
