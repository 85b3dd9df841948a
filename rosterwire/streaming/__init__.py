"""Structured Streaming queries for the ingest job and its monitoring tables."""
