"""Distance and bearing on a spherical Earth. Positions and courses are in degrees."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, atan2, cos, least, lit, radians, sin, sqrt, when

from roadstead.frames import Expression, as_column

EARTH_RADIUS_KM = 6371.0


class Position(NamedTuple):
    """A point whose coordinates are column expressions or literals."""

    latitude: Expression | float
    longitude: Expression | float

    def columns(self) -> list[Column]:
        """Return latitude and longitude as Columns."""
        return [
            lit(coord) if isinstance(coord, int | float) else as_column(coord)
            for coord in self
        ]


SHIP = Position("latitude", "longitude")


def distance_km(origin: Position, target: Position) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    (from_lat, from_lon), (to_lat, to_lon) = origin.columns(), target.columns()
    cos_lat_product = cos(radians(from_lat)) * cos(radians(to_lat))
    hav_angle = _haversine(to_lat - from_lat) + cos_lat_product * _haversine(
        to_lon - from_lon
    )
    # Floating-point error can push the value just past 1 for antipodal points.
    return asin(sqrt(when(hav_angle > 1, 1.0).otherwise(hav_angle))) * (
        2 * EARTH_RADIUS_KM
    )


def _haversine(degrees: Column) -> Column:
    return F.pow(sin(radians(degrees) / 2), 2)


def bearing(origin: Position, target: Position, mirrored: bool = False) -> Column:
    """Compute the initial bearing to ``target``, clockwise from north in [0, 360).

    The bearing is 0 when the points coincide. ``mirrored`` swaps east and west to match the
    convention of ``heading_error`` in gold.
    """
    (from_lat, from_lon), (to_lat, to_lon) = origin.columns(), target.columns()
    phi1 = radians(from_lat)
    phi2 = radians(to_lat)
    delta_lon = radians(from_lon - to_lon if mirrored else to_lon - from_lon)
    east = sin(delta_lon) * cos(phi2)
    north = cos(phi1) * sin(phi2) - sin(phi1) * cos(phi2) * cos(delta_lon)
    return (F.degrees(atan2(east, north)) + 360) % 360


def heading_error(course: Expression, target_bearing: Expression) -> Column:
    """Return the smallest angle between a course and a target bearing."""
    angle_diff = F.abs(as_column(course) - as_column(target_bearing))
    return least(angle_diff, 360 - angle_diff)
