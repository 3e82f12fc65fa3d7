"""Geospatial functions using a spherical Earth model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    col,
    cos,
    nanvl,
    pi,
    radians,
    sin,
    sqrt,
    when,
)

from aerolake.functions.columns import ColumnOrName, column, all_not_null

EARTH_RADIUS_KM = 6371.0


def has_position() -> Column:
    """Check whether latitude and longitude are both non-null."""
    return all_not_null("latitude", "longitude")


def haversine_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the great-circle distance between two points in km, or null if any coordinate is null."""
    lat1, lon1, lat2, lon2 = map(column, (lat1, lon1, lat2, lon2))
    lat_term = F.pow(sin(radians(lat2 - lat1) / 2), 2)
    lon_term = (
        cos(radians(lat1))
        * cos(radians(lat2))
        * F.pow(sin(radians(lon2 - lon1) / 2), 2)
    )
    # For antipodal points, floating-point error can push the sum above 1, making asin return NaN.
    half_angle = nanvl(asin(sqrt(lat_term + lon_term)), pi() / 2)
    return 2 * EARTH_RADIUS_KM * half_angle


def bearing(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the initial great-circle bearing from the first point to the second, in radians from north."""
    phi1 = radians(lat1)
    phi2 = radians(lat2)
    dlon = radians(column(lon2) - column(lon1))
    return atan2(
        sin(dlon) * cos(phi2), cos(phi1) * sin(phi2) - sin(phi1) * cos(phi2) * cos(dlon)
    )


def shorter_turn(degrees: Column) -> Column:
    """Normalize a longitude or course difference to the range -180 to 180 degrees."""
    return (
        when(degrees > 180, degrees - 360)
        .when(degrees < -180, degrees + 360)
        .otherwise(degrees)
    )


def unit_vector(latitude: ColumnOrName, longitude: ColumnOrName) -> dict[str, Column]:
    """Convert a position to unit-sphere ``x``, ``y`` and ``z``, avoiding edge cases at the poles and antimeridian."""
    lat = radians(latitude)
    lon = radians(longitude)
    return {"x": cos(lat) * cos(lon), "y": cos(lat) * sin(lon), "z": sin(lat)}


def within_box(
    centre_lat: ColumnOrName, centre_lon: ColumnOrName, degrees: float
) -> Column:
    """Check whether both coordinates are within ``degrees`` of the centre (inclusive, no antimeridian wraparound)."""
    lat, lon = column(centre_lat), column(centre_lon)
    in_lat_range = col("latitude").between(lat - degrees, lat + degrees)
    return in_lat_range & col("longitude").between(lon - degrees, lon + degrees)
