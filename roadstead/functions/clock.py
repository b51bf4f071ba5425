"""Date, time and work shift functions. Epoch seconds keep them independent of session time zone."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    cos,
    date_from_unix_date,
    dayofweek,
    floor,
    from_utc_timestamp,
    lit,
    month,
    pmod,
    sin,
    substring_index,
    timestamp_seconds,
    to_utc_timestamp,
    unix_seconds,
    when,
    year,
)

from roadstead.frames import Expression, as_column

HOUR_SECONDS = 3600
DAY_SECONDS = 86_400

# Terminal operating schedule. Days of the week are numbered from Sunday = 1.
WEEKEND_DAYS = (1, 7)
DAY_SHIFT_HOURS = (6, 17)
GATE_HOURS = (7, 16)

CYCLE_LENGTHS = {"hour": 24, "day_of_week": 7, "month": 12}

_UTC_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d\z"
_MAX_CLOCK_SHIFT_SECONDS = 3 * HOUR_SECONDS


def _periods_since_epoch(timestamp: Expression, period_seconds: int) -> Column:
    return floor(unix_seconds(as_column(timestamp)) / period_seconds)


def truncate_to_second(timestamp: Expression) -> Column:
    """Truncate a timestamp to whole seconds."""
    return timestamp_seconds(unix_seconds(as_column(timestamp)))


def hour_key(timestamp: Expression) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        _periods_since_epoch(timestamp, HOUR_SECONDS) * HOUR_SECONDS
    )


def utc_date(timestamp: Expression) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(_periods_since_epoch(timestamp, DAY_SECONDS).cast("int"))


def year_month(date: Expression) -> Column:
    """Format a date as a sortable year-month string, such as 2024-03."""
    return substring_index(as_column(date).cast("string"), "-", 2)


def utc_month(timestamp: Expression) -> Column:
    """Return the ``year_month`` of a timestamp's UTC date."""
    return year_month(utc_date(timestamp))


def half_year(date: Expression) -> Column:
    """Format a date as a half-year label, such as 2026H1."""
    date = as_column(date)
    return concat(
        year(date).cast("string"), when(month(date) <= 6, "H1").otherwise("H2")
    )


def parse_utc_time(text: Expression) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` (space or T separator) as UTC. Return null for other input."""
    text = as_column(text)
    return when(text.rlike(_UTC_TIME), concat(text, lit("Z")).try_cast("timestamp"))


def local_to_utc(local_time: Expression, time_zone: str) -> Column:
    """Convert a local time in ``time_zone``, stored as if it were UTC, to the actual instant.

    At DST transitions, ambiguous times resolve to the later instant and nonexistent times to null.
    """
    local_time = as_column(local_time)
    earlier = to_utc_timestamp(local_time, time_zone)
    shifted_time = timestamp_seconds(
        unix_seconds(local_time) + _MAX_CLOCK_SHIFT_SECONDS
    )
    later = timestamp_seconds(
        unix_seconds(to_utc_timestamp(shifted_time, time_zone))
        - _MAX_CLOCK_SHIFT_SECONDS
    )
    return coalesce(
        *(
            when(from_utc_timestamp(candidate, time_zone) == local_time, candidate)
            for candidate in (later, earlier)
        )
    )


def calendar_parts(timestamp: Expression, time_zone: str = "UTC") -> dict[str, Column]:
    """Extract ``hour``, ``day_of_week`` (Sunday is 1) and ``month`` in ``time_zone``."""
    local_time = (
        timestamp
        if time_zone == "UTC"
        else from_utc_timestamp(as_column(timestamp), time_zone)
    )
    local_date = utc_date(local_time)
    return {
        "hour": pmod(_periods_since_epoch(local_time, HOUR_SECONDS), 24).cast("int"),
        "day_of_week": dayofweek(local_date),
        "month": month(local_date),
    }


def cyclical_encoding(parts: dict[str, Column]) -> dict[str, Column]:
    """Encode calendar parts as sine and cosine features, so that 23:00 is adjacent to 00:00."""
    encoded = {}
    for name, period in CYCLE_LENGTHS.items():
        angle = parts[name] * math.tau / period
        encoded |= {f"{name}_sin": sin(angle), f"{name}_cos": cos(angle)}
    return encoded


def shift_flags(parts: dict[str, Column]) -> dict[str, Column]:
    """Return 0/1 indicator columns for weekends, the night shift and gate opening hours."""
    is_weekend = parts["day_of_week"].isin(*WEEKEND_DAYS)
    flags = {
        "is_weekend": is_weekend,
        "is_night_shift": ~parts["hour"].between(*DAY_SHIFT_HOURS),
        "is_gate_hours": parts["hour"].between(*GATE_HOURS) & ~is_weekend,
    }
    return {name: flag.cast("int") for name, flag in flags.items()}
