"""Structured Streaming jobs over poll files as they land."""
