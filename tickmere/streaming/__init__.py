"""Structured Streaming jobs that ingest message logs into tables with exactly-once semantics."""
