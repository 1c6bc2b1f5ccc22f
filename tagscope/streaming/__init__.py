"""Structured Streaming jobs over the observation and document streams."""
