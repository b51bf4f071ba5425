"""Row-level features derived from a single ping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from roadstead.frames import with_columns
from roadstead.functions import clock, geo, vessel
from roadstead.settings import DEFAULTS, Port, Settings


def distance_to_port(port: Port = DEFAULTS.port) -> Column:
    """Return the distance in kilometres from the ping's position to the port's reference point."""
    return geo.distance_km(geo.SHIP, geo.Position(port.latitude, port.longitude))


def course_error(port: Port, true_bearing: bool) -> Column:
    """Return the angle in degrees between the course and the true or mirrored bearing to the port."""
    port_position = geo.Position(port.latitude, port.longitude)
    return geo.heading_error(
        "cog", geo.bearing(geo.SHIP, port_position, mirrored=not true_bearing)
    )


def with_geometry(pings: DataFrame) -> DataFrame:
    """Add ``vessel_area``, ``dimension_ratio`` and ``draft_to_length_ratio``."""
    return with_columns(pings, **vessel.geometry())


def with_calendar(
    pings: DataFrame, timezone: str = DEFAULTS.rules.calendar_zone
) -> DataFrame:
    """Add the UTC ``hour_key``, plus calendar parts, cyclical encodings and shift flags in ``timezone``."""
    calendar_parts = clock.calendar_parts("base_date_time", timezone)
    return with_columns(
        pings,
        hour_key=clock.hour_key("base_date_time"),
        **calendar_parts,
        **clock.cyclical_encoding(calendar_parts),
        **clock.shift_flags(calendar_parts),
    )


def with_approach(pings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``distance_to_port``, ``heading_error`` and ``is_in_waiting_area``."""
    approach_df = with_columns(
        pings,
        distance_to_port=distance_to_port(settings.port),
        heading_error=course_error(settings.port, settings.rules.true_bearing),
    )
    return with_columns(
        approach_df, is_in_waiting_area=vessel.in_waiting_area(settings.rules)
    )
