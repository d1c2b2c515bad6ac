"""Readers and writers for pings, segments, weather and reports."""
