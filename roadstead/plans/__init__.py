"""Batch jobs that read stored input, run validation and reporting, and write their output."""
