"""Vessel features derived from dimensions, speed and navigation status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from roadstead.frames import Expression, as_column
from roadstead.settings import Rules

# AIS navigation status codes.
AT_ANCHOR = 1
MOORED = 5

# Size class length limits, in metres. The last two are set by the Panama Canal locks.
FEEDER_LENGTH_LIMIT = 200
PANAMAX_MAX_LENGTH = 294.13
NEO_PANAMAX_MAX_LENGTH = 366

# Minimum deck areas for size categories 1, 2 and 3, in square metres.
SIZE_CATEGORY_AREAS = (1_000, 5_000, 15_000)


def geometry(
    length: Expression = "length",
    width: Expression = "width",
    draft: Expression = "draft",
) -> dict[str, Column]:
    """Compute the deck area and the length-to-width and draft-to-length ratios.

    Each is null if a missing or invalid dimension leaves it undefined.
    """
    length = as_column(length)
    width = as_column(width)
    draft = as_column(draft)
    has_length, has_width = length > 0, width > 0
    return {
        "vessel_area": when(has_length & has_width, length * width),
        "dimension_ratio": when(has_width, length / width),
        "draft_to_length_ratio": when(has_length, draft / length),
    }


def length_class(length: Expression) -> Column:
    """Return the industry size class for a vessel length."""
    length = as_column(length)
    return (
        when(length > NEO_PANAMAX_MAX_LENGTH, "ULCV")
        .when(length > PANAMAX_MAX_LENGTH, "Neo-Panamax")
        .when(length >= FEEDER_LENGTH_LIMIT, "Panamax")
        .when(length > 0, "Feeder")
        .otherwise("Unknown")
    )


def size_category(area: Expression) -> Column:
    """Bucket deck area into categories 0 to 3. A null area maps to the largest category."""
    area = as_column(area)
    category_cases = [
        when(area < limit, code) for code, limit in enumerate(SIZE_CATEGORY_AREAS)
    ]
    return coalesce(*category_cases, lit(len(SIZE_CATEGORY_AREAS)))


def in_waiting_area(
    rules: Rules,
    speed: Expression = "sog",
    distance: Expression = "distance_to_port",
    status: Expression = "status",
) -> Column:
    """Return whether a vessel is anchored and stationary within the anchorage distance range.

    The result is null if it depends on a missing value.
    """
    distance = as_column(distance)
    in_anchorage = (distance > rules.anchorage_min_km) & (
        distance < rules.anchorage_max_km
    )
    return (
        (as_column(status) == AT_ANCHOR)
        & (as_column(speed) < rules.stationary_knots)
        & in_anchorage
    )


def is_moored(
    rules: Rules,
    speed: Expression = "sog",
    distance: Expression = "distance_to_port",
    status: Expression = "status",
) -> Column:
    """Return whether a vessel reports moored status or is stationary within berth distance.

    The second check is needed because crews often forget to update the status.
    """
    at_berth = (as_column(speed) < rules.stationary_knots) & (
        as_column(distance) < rules.berth_km
    )
    return (as_column(status) == MOORED) | at_berth
