"""Structured Streaming versions of the load, history and summary jobs."""
