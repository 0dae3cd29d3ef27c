"""Incrementally update stored tables using Structured Streaming, with exactly-once semantics."""
