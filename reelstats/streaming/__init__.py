"""Structured Streaming jobs: CSV ingest and continuously updated rankings."""
