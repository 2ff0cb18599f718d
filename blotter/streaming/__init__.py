"""Structured Streaming jobs over the payload stream."""
