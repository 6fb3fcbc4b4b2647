"""Coordinates and distances on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    concat_ws,
    cos,
    floor,
    lit,
    nanvl,
    pi,
    radians,
    rint,
    sin,
    sqrt,
)

EARTH_RADIUS_M = 6_371_000.0


def nan_to_null(column: str) -> Column:
    return nanvl(col(column), lit(None).cast("double"))


def round_coordinate(column: str) -> Column:
    """Round to four decimal places, half to even, in binary floating point.

    ``round`` and ``bround`` work on the decimal representation and break ties differently.
    """
    return rint(col(column) * 1e4) / 1e4


def is_valid_position(lat: str = "lat", lng: str = "lng") -> Column:
    """Check that coordinates are in range and not (0, 0), which GPS receivers report without a fix."""
    latitude, longitude = col(lat), col(lng)
    return (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )


def great_circle_m(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the haversine distance in metres, or null if any coordinate is null."""
    sin_half_dlat = sin(radians(col(lat_b) - col(lat_a)) / 2)
    sin_half_dlng = sin(radians(col(lng_b) - col(lng_a)) / 2)
    haversine = F.pow(sin_half_dlat, 2) + cos(radians(lat_a)) * cos(
        radians(lat_b)
    ) * F.pow(sin_half_dlng, 2)
    # For antipodal points, rounding error can push the haversine above 1, where asin is undefined.
    return 2 * EARTH_RADIUS_M * nanvl(asin(sqrt(haversine)), pi() / 2)


def earth_centred_m(
    lat: str = "lat", lng: str = "lng"
) -> tuple[Column, Column, Column]:
    """Return Cartesian x, y and z in metres, which are continuous across the poles and the antimeridian."""
    lat_rad, lng_rad = radians(lat), radians(lng)
    axis_distance = EARTH_RADIUS_M * cos(lat_rad)
    return (
        axis_distance * cos(lng_rad),
        axis_distance * sin(lng_rad),
        EARTH_RADIUS_M * sin(lat_rad),
    )


def grid_cell(degrees: float, lat: str = "lat", lng: str = "lng") -> Column:
    """Return the grid cell key for a position, or an empty string if the position is missing."""
    return concat_ws(":", floor(col(lat) / degrees), floor(col(lng) / degrees))
