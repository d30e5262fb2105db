"""Structured Streaming jobs: bronze ingest, live current state, windows."""
