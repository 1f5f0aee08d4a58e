"""Structured Streaming jobs. Each recovers from its checkpoint with exactly-once semantics."""
