"""Target transforms and bucketing of wait times for training and evaluation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expm1, log1p, when

from roadstead.frames import Expression, as_column
from roadstead.functions.numbers import clip

# Quantile levels for the prediction interval bounds and the median.
QUANTILE_LEVELS = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# Inclusive lower bounds of delay classes 1, 2 and 3, in minutes.
CLASS_THRESHOLDS = (60, 360, 1440)

# Reporting bucket labels and their inclusive upper bounds, in minutes.
BUCKET_LIMITS = {
    "0: Immediate": 0,
    "1: < 1 hour": 60,
    "2: 1-6 hours": 360,
    "3: 6-24 hours": 1440,
}
LAST_BUCKET = "4: > 24 hours"


def to_log_scale(minutes: Expression) -> Column:
    """Return ``ln(1 + minutes)``, which keeps rare, very long waits from dominating the fit."""
    return log1p(as_column(minutes))


def to_minutes(log_value: Expression) -> Column:
    """Convert a log-scale prediction back to minutes, clipped at zero."""
    return clip(expm1(as_column(log_value)), lowest=0.0)


def delay_class(minutes: Expression) -> Column:
    """Return the delay class: 0 under an hour, 1 under six hours, 2 under a day, otherwise 3."""
    minutes = as_column(minutes)
    first, *rest = [
        (minutes >= threshold).cast("int") for threshold in CLASS_THRESHOLDS
    ]
    return sum(rest, first)


def delay_bucket(minutes: Expression) -> Column:
    """Return the reporting bucket label. Unlike in ``delay_class``, upper bounds are inclusive."""
    minutes = as_column(minutes)
    bucket_cases = [
        when(minutes <= limit, label) for label, limit in BUCKET_LIMITS.items()
    ]
    return coalesce(*bucket_cases, when(minutes.isNotNull(), LAST_BUCKET))
