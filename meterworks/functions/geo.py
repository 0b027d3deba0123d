"""Distance calculations on a spherical Earth. Coordinates are longitude and latitude in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METRES = 6_378_100.0


def is_valid_coordinate(lon: Column, lat: Column) -> Column:
    """Check whether longitude and latitude are within their valid ranges."""
    return (F.abs(lon) <= 180) & (F.abs(lat) <= 90)


def haversine_metres(
    lon: Column, lat: Column, other_lon: Column, other_lat: Column
) -> Column:
    """Compute the haversine distance in metres, which is numerically stable for nearby points."""
    lat_term = F.pow(F.sin(F.radians(other_lat - lat) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(other_lon - lon) / 2), 2)
    haversine = (
        lat_term + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * lon_term
    )
    return F.asin(F.sqrt(F.least(haversine, F.lit(1.0)))) * (2 * EARTH_RADIUS_METRES)


def to_cartesian(lon: Column, lat: Column) -> dict[str, Column]:
    """Convert a point to Earth-centred ``x``, ``y`` and ``z`` coordinates in metres.

    Euclidean distance between these points preserves the ordering of great-circle distance, with no
    special handling for the poles or the antimeridian.
    """
    xy_radius = F.cos(F.radians(lat)) * EARTH_RADIUS_METRES
    return {
        "x": xy_radius * F.cos(F.radians(lon)),
        "y": xy_radius * F.sin(F.radians(lon)),
        "z": F.sin(F.radians(lat)) * EARTH_RADIUS_METRES,
    }
