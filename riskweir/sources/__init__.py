"""Data sources and sinks: input tables, topics, persistent tables and scratch storage."""
