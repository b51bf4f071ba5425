"""Training, scoring, explanation and evaluation of time-to-mooring models."""
