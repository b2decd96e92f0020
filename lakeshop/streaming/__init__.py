"""Structured Streaming ingestion of the landing zone."""
