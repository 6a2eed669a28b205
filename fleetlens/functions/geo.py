"""Distance, projection and rounding expressions built from Spark's built-ins."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.config import EARTH_RADIUS_M, WGS84_A, WGS84_E


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_m(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres on a sphere."""
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(col(lon2)) - F.radians(col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def mercator_x(lon) -> Column:
    """Ellipsoidal Mercator easting (EPSG:3395), in metres."""
    return F.lit(WGS84_A) * F.radians(col(lon))


def mercator_y(lat) -> Column:
    """Ellipsoidal Mercator northing (EPSG:3395), in metres."""
    s = F.sin(F.radians(col(lat)))
    return F.lit(WGS84_A) * (F.atanh(s) - F.lit(WGS84_E) * F.atanh(F.lit(WGS84_E) * s))


def round_half_even(x, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even on ``x * 10^digits``."""
    scale = float(10 ** digits)
    return F.rint(col(x) * scale) / scale


def grid_key(x, digits: int) -> Column:
    """The integer grid cell of ``x`` at ``digits`` decimals (ties to even)."""
    return F.rint(col(x) * float(10 ** digits))


def meters_per_degree_lat(radius: float = EARTH_RADIUS_M) -> float:
    return radius * math.pi / 180.0
