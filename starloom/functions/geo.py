"""Coordinates and distances on a spherical Earth. Angles are in degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

from starloom.functions.logic import as_column

EARTH_RADIUS_M = 6_371_000.0


def is_valid_coordinate(latitude: Column | str, longitude: Column | str) -> Column:
    """Return whether both coordinates are in range; false or null if either is null."""
    return as_column(latitude).between(-90, 90) & as_column(longitude).between(
        -180, 180
    )


def unit_vector(latitude: Column | str, longitude: Column | str) -> dict[str, Column]:
    """Convert to ``x``, ``y`` and ``z`` on the unit sphere, avoiding edge cases at the poles and antimeridian."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return {
        "x": cos(lat_rad) * cos(lon_rad),
        "y": cos(lat_rad) * sin(lon_rad),
        "z": sin(lat_rad),
    }


def great_circle_m(
    lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str
) -> Column:
    """Return the haversine distance between two points in metres, or null if any coordinate is null."""
    sin_dlat = sin(radians(as_column(lat2) - as_column(lat1)) / 2)
    sin_dlon = sin(radians(as_column(lon2) - as_column(lon1)) / 2)
    haversine = (
        sin_dlat * sin_dlat
        + cos(radians(lat1)) * cos(radians(lat2)) * sin_dlon * sin_dlon
    )
    return (
        2 * EARTH_RADIUS_M * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )
