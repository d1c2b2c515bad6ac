"""Distances between two positions as JVM column expressions.

Both take latitudes first, then longitudes, in degrees, and give metres.  A
null input gives null.  They stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371000.0

DistanceFn = Callable[[Column, Column, Column, Column], Column]


def equirectangular_m(lat1: Column, lat2: Column, lon1: Column, lon2: Column) -> Column:
    """Equirectangular approximation: R * sqrt((dlon * cos(mean lat))^2 + dlat^2).

    Longitude does not wrap at 180 degrees.
    """
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    lam1, lam2 = F.radians(lon1), F.radians(lon2)
    x = (lam2 - lam1) * F.cos((phi1 + phi2) / 2)
    y = phi2 - phi1
    return F.lit(EARTH_RADIUS_M) * F.sqrt(x * x + y * y)


def haversine_m(lat1: Column, lat2: Column, lon1: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere of the mean Earth radius."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = phi2 - phi1
    dlam = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlam / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(a))
