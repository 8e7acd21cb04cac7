"""Structured Streaming versions of the aircraft count and the daily-file load."""
