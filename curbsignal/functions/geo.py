"""Coordinate and distance expressions, assuming a spherical Earth."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3958.8

COORDINATES = ("latitude", "longitude")


def has_coordinates() -> Column:
    """Return whether ``latitude`` and ``longitude`` are both non-null, without checking their range."""
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def has_valid_coordinates() -> Column:
    """Return whether ``latitude`` and ``longitude`` are in range. NaN counts as out of range."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def haversine_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the great-circle distance in miles between two points given in degrees."""
    sin_half_dlat = F.sin(F.radians(lat2 - lat1) / 2)
    sin_half_dlon = F.sin(F.radians(lon2 - lon1) / 2)
    half_chord = F.sqrt(
        sin_half_dlat**2
        + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * sin_half_dlon**2
    )
    # Rounding can push the half chord of antipodal points just above 1, where asin returns NaN.
    return 2 * EARTH_RADIUS_MILES * F.nanvl(F.asin(half_chord), F.lit(math.pi / 2))


def to_cartesian_miles(latitude: Column | str, longitude: Column | str) -> list[Column]:
    """Convert to Earth-centred x, y and z, which need no special handling at the poles or antimeridian."""
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    xy_radius = EARTH_RADIUS_MILES * F.cos(lat)
    return [
        xy_radius * F.cos(lon),
        xy_radius * F.sin(lon),
        EARTH_RADIUS_MILES * F.sin(lat),
    ]


def arc_to_chord_miles(arc_miles: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance between its endpoints."""
    diameter = 2 * EARTH_RADIUS_MILES
    return diameter * math.sin(min(arc_miles / diameter, math.pi / 2))


def point_wkt(longitude: Column | str, latitude: Column | str) -> Column:
    """Format a point as well-known text (WKT), ``POINT (longitude latitude)``, at full precision."""
    return F.concat(F.lit("POINT ("), longitude, F.lit(" "), latitude, F.lit(")"))


def snap_coordinate(degrees: Column, decimals: int = 3) -> Column:
    """Convert a coordinate to integer units of ``10 ** -decimals`` degrees, rounding half to even.

    Returns null on integer overflow.
    """
    return F.rint(degrees * float(10**decimals)).try_cast("int")
