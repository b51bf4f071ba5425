"""Port visits, congestion and waiting-time forecasts from AIS ship reports, on Spark."""

from roadstead.errors import MissingDatasetError, ValidationError
from roadstead.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "MissingDatasetError", "Settings", "ValidationError"]
