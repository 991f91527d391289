"""Incremental ingestion with Structured Streaming: exactly-once loads, merges and counts."""
