"""Geospatial expressions and the rules for assigning records to one of the two cities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
CITIES = ("nyc", "jc")

# Jersey City lies west of this longitude and north of this latitude. The longitude excludes
# Manhattan; the latitude excludes the part of Brooklyn that extends equally far west.
_JC_EAST_EDGE = -74.02
_JC_SOUTH_EDGE = 40.66


def _city_code(in_jersey_city: Column) -> Column:
    return F.when(in_jersey_city, "jc").otherwise("nyc")


def city_of_position(lat: Column, lon: Column) -> Column:
    """Derive a station's city from its coordinates, defaulting to ``nyc`` if they are unknown."""
    return _city_code((lon < _JC_EAST_EDGE) & (lat > _JC_SOUTH_EDGE))


def city_of_path(path: Column) -> Column:
    """Derive a trip's city from the landing folder of its source file."""
    return _city_code(path.contains("/trips/jc/"))


def city_of_archive(key: Column) -> Column:
    """Derive a monthly archive's city from its file name prefix."""
    return _city_code(key.startswith("JC-"))


def is_placeholder_position(lat: Column, lon: Column) -> Column:
    """Check for the (0, 0) placeholder that devices report when they have no position."""
    return (lat == 0) & (lon == 0)


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the haversine great-circle distance in metres, or null if any coordinate is null."""
    lat_term = F.sin(F.radians(lat_b - lat_a) / 2) ** 2
    lon_term = F.sin(F.radians(lon_b - lon_a) / 2) ** 2
    haversine = F.abs(
        lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    )
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_cartesian(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert a position to Earth-centred ``x``, ``y`` and ``z`` coordinates in metres.

    A grid over these axes has no discontinuity at the antimeridian or singularity at the poles.
    """
    axis_distance = EARTH_RADIUS_M * F.cos(F.radians(lat))
    return {
        "x": axis_distance * F.cos(F.radians(lon)),
        "y": axis_distance * F.sin(F.radians(lon)),
        "z": EARTH_RADIUS_M * F.sin(F.radians(lat)),
    }
