"""Structured Streaming jobs that update stored tables incrementally with exactly-once semantics."""
