"""Structured Streaming ingestion of report drop files."""
