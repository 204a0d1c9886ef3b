"""Parsing of stored map-service responses (JSON) and transit-route responses (XML).

Responses are kept as text columns, one per request; these helpers turn them into columns or
rows with the built-in ``from_json`` / ``from_xml`` parsers, so parsing stays in the JVM and a
malformed response yields nulls instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REGION_SCHEMA = "documents array<struct<region_type string, region_2depth_name string, region_3depth_name string>>"
ADDRESS_SCHEMA = "documents array<struct<x string, y string, road_address struct<address_name string>>>"
PLACES_SCHEMA = ("documents array<struct<place_name string, road_address_name string, address_name string, "
                 "x string, y string, category_name string>>")
# Route-by-station responses: ServiceResult / msgBody / itemList (one per route).
ROUTES_SCHEMA = "msgBody struct<itemList array<struct<busRouteNm string, routeType string>>>"


def region_from_json(payload: Column) -> Column:
    """``'<level 2>_<level 3>'`` of the first document whose ``region_type`` is 'H'; null otherwise."""
    docs = F.from_json(payload, REGION_SCHEMA)["documents"]
    first = F.try_element_at(F.filter(docs, lambda d: d["region_type"] == F.lit("H")), F.lit(1))
    return F.when(first.isNotNull(), F.concat_ws("_", first["region_2depth_name"], first["region_3depth_name"]))


def geocode_from_json(df: DataFrame, payload: str) -> DataFrame:
    """Road address (empty when absent) and coordinates of the first document; rows without one keep nulls."""
    first = F.try_element_at(F.from_json(F.col(payload), ADDRESS_SCHEMA)["documents"], F.lit(1))
    return df.withColumns({
        "road_address": F.when(first.isNotNull(), F.coalesce(first["road_address"]["address_name"], F.lit(""))),
        "lat": first["y"].try_cast("double"),
        "lon": first["x"].try_cast("double")})


def places_from_json(df: DataFrame, key: str, payload: str) -> DataFrame:
    """One row per returned place: name, address (the lot address when the road address is empty),
    coordinates and category."""
    docs = F.from_json(F.col(payload), PLACES_SCHEMA)["documents"]
    p = df.select(key, F.explode(docs).alias("_p"))
    return p.select(key, F.col("_p.place_name").alias("place_name"),
                    F.coalesce(F.nullif(F.col("_p.road_address_name"), F.lit("")), F.col("_p.address_name")).alias("address"),
                    F.col("_p.y").try_cast("double").alias("lat"), F.col("_p.x").try_cast("double").alias("lon"),
                    F.col("_p.category_name").alias("category"))


def routes_from_xml(df: DataFrame, key: str, payload: str) -> DataFrame:
    """One ``(key, route_name, route_type)`` row per ``itemList`` element of a route-by-station response."""
    items = F.from_xml(F.col(payload), ROUTES_SCHEMA)["msgBody"]["itemList"]
    r = df.select(key, F.explode(items).alias("_i"))
    return r.select(key, F.col("_i.busRouteNm").alias("route_name"), F.col("_i.routeType").alias("route_type"))
