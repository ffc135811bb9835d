"""Streaming ingestion, cleaning, scoring and monitoring."""
