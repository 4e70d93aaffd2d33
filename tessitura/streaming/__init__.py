"""Structured Streaming jobs over delivered lines."""
