"""Structured Streaming jobs over a trip stream."""
