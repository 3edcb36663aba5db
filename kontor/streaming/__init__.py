"""Incremental ingestion of newly delivered files with Structured Streaming."""
