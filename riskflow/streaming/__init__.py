"""Structured Streaming jobs: bronze ingest, streaming silver, quality counts, refresh, alerting."""
