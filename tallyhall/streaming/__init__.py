"""Structured Streaming jobs over arriving ticket lines and order events."""
