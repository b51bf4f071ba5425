"""Structured Streaming jobs that incrementally update tables, with no cutoff for late data."""
