"""Structured Streaming ingest of landed batch files, API pages and uploads."""
