"""Structured Streaming ingestion and running aggregates over landed files."""
