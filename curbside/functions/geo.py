"""Points and great-circle distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_008.8  # mean Earth radius in metres


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def valid_point(lat: str | Column, lon: str | Column) -> Column:
    """Both parts non-NULL, non-zero and within the latitude and longitude ranges."""
    la, lo = _c(lat), _c(lon)
    return (
        la.isNotNull() & lo.isNotNull() & (la != 0) & (lo != 0)
        & la.between(-90, 90) & lo.between(-180, 180)
    )


def haversine_m(lat1: str | Column, lon1: str | Column, lat2: str | Column, lon2: str | Column) -> Column:
    """Great-circle distance in metres on a sphere of radius :data:`EARTH_RADIUS_M`."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dlat = p2 - p1
    dlon = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))
