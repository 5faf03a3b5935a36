"""Structured Streaming jobs that update tables and reports with exactly-once semantics."""
