"""Geospatial distances. A position is a struct of ``longitude`` and ``latitude`` in degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(longitude: Column, latitude: Column) -> Column:
    """Check that coordinates are in range and not (0, 0), the placeholder for unsurveyed sites."""
    in_range = longitude.between(-180, 180) & latitude.between(-90, 90)
    return in_range & ((longitude != 0) | (latitude != 0))


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance: exactly 0 for equal positions, null if either is null."""
    sin_lat = sin(radians(end["latitude"] - start["latitude"]) / 2)
    sin_lon = sin(radians(end["longitude"] - start["longitude"]) / 2)
    cos_product = cos(radians(start["latitude"])) * cos(radians(end["latitude"]))
    half_chord = least(
        sqrt(sin_lat * sin_lat + cos_product * sin_lon * sin_lon), lit(1.0)
    )
    return when(
        start.isNotNull() & end.isNotNull(), 2 * EARTH_RADIUS_KM * asin(half_chord)
    )


def cartesian_km(position: Column) -> tuple[Column, Column, Column]:
    """Convert a position to Earth-centred Cartesian coordinates in kilometres.

    Euclidean distances between these points have the same ordering as great-circle distances, and
    need no special handling at the poles or the antimeridian.
    """
    longitude = radians(position["longitude"])
    latitude = radians(position["latitude"])
    xy_radius = EARTH_RADIUS_KM * cos(latitude)
    return (
        xy_radius * cos(longitude),
        xy_radius * sin(longitude),
        EARTH_RADIUS_KM * sin(latitude),
    )
