"""Positions and distances on a spherical Earth."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    cos,
    degrees,
    hypot,
    lit,
    nanvl,
    radians,
    sin,
    sqrt,
)

from marketspark.functions.values import ColumnOrName, is_finite

EARTH_RADIUS_KM = 6371.0


class Position(NamedTuple):
    """A pair of latitude and longitude columns, in degrees."""

    lat: ColumnOrName
    lng: ColumnOrName

    def is_known(self) -> Column:
        """Return whether both coordinates are finite numbers."""
        return is_finite(self.lat) & is_finite(self.lng)


def distance_km(origin: Position, destination: Position) -> Column:
    """Compute great-circle distance with the haversine formula; null if any coordinate is null."""
    from_lat = radians(origin.lat)
    to_lat = radians(destination.lat)
    hav_dlat = _haversine(to_lat - from_lat)
    hav_dlng = _haversine(radians(destination.lng) - radians(origin.lng))
    half_chord = sqrt(F.abs(hav_dlat + cos(from_lat) * cos(to_lat) * hav_dlng))
    # For antipodal points, floating-point error can push the argument past 1, where asin gives NaN.
    return 2 * EARTH_RADIUS_KM * nanvl(asin(half_chord), lit(math.pi / 2))


def to_unit_vector(position: Position) -> tuple[Column, Column, Column]:
    """Convert to an (x, y, z) unit vector, which avoids edge cases at the poles and date line."""
    lat = radians(position.lat)
    lng = radians(position.lng)
    return cos(lat) * cos(lng), cos(lat) * sin(lng), sin(lat)


def vector_to_position(x: ColumnOrName, y: ColumnOrName, z: ColumnOrName) -> Position:
    """Convert a Cartesian vector to latitude and longitude."""
    return Position(lat=degrees(atan2(z, hypot(x, y))), lng=degrees(atan2(y, x)))


def _haversine(angle: Column) -> Column:
    return F.pow(sin(angle / 2), 2)
