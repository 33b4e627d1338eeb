"""Structured Streaming jobs: file ingest into bronze, latest-row upserts, version history."""
