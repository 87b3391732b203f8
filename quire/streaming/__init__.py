"""Structured Streaming ingest, running counts and upserts."""
