"""Great-circle distance and point text parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle metres in the ``atan2`` form."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


_POINT = r"^\s*POINT\s*\(\s*(\S+)\s+(\S+)\s*\)\s*$"


def point_lon(wkt: Column) -> Column:
    """Longitude (x) of ``POINT(x y)`` text; null when the text does not parse."""
    return F.regexp_extract(wkt, _POINT, 1).try_cast("double")


def point_lat(wkt: Column) -> Column:
    """Latitude (y) of ``POINT(x y)`` text; null when the text does not parse."""
    return F.regexp_extract(wkt, _POINT, 2).try_cast("double")
