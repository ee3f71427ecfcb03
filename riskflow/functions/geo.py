"""Geodesy on a sphere of radius 6371 km, as native column expressions.

Positions are latitude and longitude in degrees.  Every function preserves
NULL: a NULL input gives a NULL result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE_GRID = 111.0  # rough km per degree used by the grid distance
KM_PER_DEGREE = math.pi * EARTH_RADIUS_KM / 180.0  # great-circle km per degree of arc


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def haversine_term(lat1, lon1, lat2, lon2) -> Column:
    """a = sin²(Δφ/2) + cos φ1 · cos φ2 · sin²(Δλ/2), capped at 1."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dp = p2 - p1
    dl = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    # Rounding can push a just past 1 near antipodes; asin would then be NaN.
    return F.when(a > 1.0, F.lit(1.0)).otherwise(a)


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km."""
    return 2.0 * EARTH_RADIUS_KM * F.asin(F.sqrt(haversine_term(lat1, lon1, lat2, lon2)))


def grid_km(lat1, lon1, lat2, lon2) -> Column:
    """Rough distance 111 · (|Δlat| + |Δlon|), without latitude scaling or wrap."""
    return KM_PER_DEGREE_GRID * (F.abs(_c(lat2) - _c(lat1)) + F.abs(_c(lon2) - _c(lon1)))


def bearing_degrees(lat1, lon1, lat2, lon2) -> Column:
    """Initial heading from point 1 to point 2 in [0, 360); 0 for identical points."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dl = F.radians(_c(lon2)) - F.radians(_c(lon1))
    x = F.sin(dl) * F.cos(p2)
    y = F.cos(p1) * F.sin(p2) - F.sin(p1) * F.cos(p2) * F.cos(dl)
    deg = F.degrees(F.atan2(x, y))
    b = F.pmod(deg + 360.0, F.lit(360.0))
    # pmod can return 360.0 itself for tiny negative angles after rounding.
    return F.when(b >= 360.0, F.lit(0.0)).otherwise(b)


def speed_kmh(distance_km: Column, hours: Column) -> Column:
    """km / hours when hours > 0, else 0 (also when either side is NULL)."""
    return F.when(hours > 0, distance_km / hours).otherwise(F.lit(0.0))


def is_impossible_travel(distance_km: Column, hours: Column, max_kmh: float = 800.0) -> Column:
    """Speed above ``max_kmh``, or any movement in zero or negative time."""
    return F.when(hours > 0, distance_km / hours > max_kmh).otherwise(distance_km > 0)


def round_half_away(c: Column, decimals: int = 2) -> Column:
    """Round to ``decimals`` places, halves away from zero (decimal text semantics)."""
    return F.round(c, decimals)


def unit_vector(lat, lon) -> tuple[Column, Column, Column]:
    """(x, y, z) of a position on the unit sphere."""
    p, l = F.radians(_c(lat)), F.radians(_c(lon))
    return F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)
