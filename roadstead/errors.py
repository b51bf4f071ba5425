"""Exceptions for expected job failures, as opposed to bugs and cluster errors."""


class ValidationError(ValueError):
    """Raised when data violates a constraint that downstream steps depend on."""


class MissingDatasetError(FileNotFoundError):
    """Raised when a job's input dataset has not been written yet."""
