"""Structured Streaming job execution and stateful operators that persist state across micro-batches."""
