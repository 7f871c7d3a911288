"""Positions on the earth, taken as a sphere."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_KM = 6371.0


def km_between(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Great-circle distance between two positions in degrees; the same in both directions."""
    rise = F.sin(F.radians(F.col(lat) - F.col(other_lat)) / 2)
    turn = F.sin(F.radians(F.col(lon) - F.col(other_lon)) / 2)
    part = rise * rise + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * turn * turn
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(F.lit(1.0), part)))


def cube_of(lat: str, lon: str, km: float) -> list[Column]:
    """Cell numbers of a position in a space grid of cubes ``km`` wide.

    Straight lines are never longer than great circles, so positions within ``km`` of each other lie
    in the same or in touching cubes, also at the poles and across 180 degrees.
    """
    x = F.cos(F.radians(lat)) * F.cos(F.radians(lon))
    y = F.cos(F.radians(lat)) * F.sin(F.radians(lon))
    # A hair wider than asked, so that rounding cannot push a neighbour two cubes away.
    return [F.floor(axis * (EARTH_KM / (km * 1.000001))) for axis in (x, y, F.sin(F.radians(lat)))]
