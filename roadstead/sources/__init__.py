"""Readers and writers for daily CSV files, saved weather responses and stored tables."""
