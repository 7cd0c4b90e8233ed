"""Structured Streaming jobs that ingest, validate and score incoming passenger records."""
