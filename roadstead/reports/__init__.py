"""Reports on data quality, traffic and delays, each returned as a small DataFrame."""
