"""Transit-access jobs over city points: proximity counts, radius search and a mobility index.

Proximity joins use a grid: each point is assigned a cell no smaller than the search
distance, so every match lies in the same or a neighbouring cell. The join is an equi-join
on cells followed by the exact test, never a comparison of all pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions.geo import EARTH_RADIUS_M, haversine_m, point_lat, point_lon
from plinth.operators.nearest import nearest_points
from plinth.operators.rows import first_per_key
from plinth.session import output_dir
from plinth.sources.files import write_csv
from plinth.sources.tables import read_table

# Cells are widened by this factor so floating-point noise never moves a match two cells away.
_CELL_SLACK = 1.000001


def points(spark: SparkSession, data_dir: str, cols: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "transit_points", cols)


def _with_coords(df: DataFrame) -> DataFrame:
    return df.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def box_counts(centres: DataFrame, targets: DataFrame, delta: float, id_col: str, out: str) -> DataFrame:
    """For each centre, the targets with ``|dlat| <= delta`` and ``|dlon| <= delta`` (0 when none).

    Targets sharing exact coordinates are collapsed to one weighted row first, so repeated
    locations never multiply the join. Each target enters the nine cells around it; every centre stays one row.
    """
    size = delta * _CELL_SLACK
    offs = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
    t = (targets.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("_w")).withColumn("_o", F.explode(offs))
         .withColumn("_cy", F.floor(F.col("latitude") / size) + F.col("_o.dy"))
         .withColumn("_cx", F.floor(F.col("longitude") / size) + F.col("_o.dx")).drop("_o"))
    c = (centres.select(id_col, F.col("latitude").alias("_lat0"), F.col("longitude").alias("_lon0"))
         .withColumn("_cy", F.floor(F.col("_lat0") / size)).withColumn("_cx", F.floor(F.col("_lon0") / size)))
    m = (c.join(t, ["_cy", "_cx"])
         .where((F.abs(F.col("latitude") - F.col("_lat0")) <= delta) & (F.abs(F.col("longitude") - F.col("_lon0")) <= delta))
         .groupBy(id_col).agg(F.sum("_w").alias(out)))
    return (centres.select(id_col).join(m, id_col, "left")
            .select(id_col, F.coalesce(F.col(out), F.lit(0)).cast("bigint").alias(out)))


def transit_count_nearby(spark: SparkSession, data_dir: str, delta: float = 0.005) -> DataFrame:
    """Bus stops in an inclusive 0.005-degree box around every point with coordinates."""
    p = _with_coords(points(spark, data_dir, ["point_id", "kind", "latitude", "longitude"]))
    return box_counts(p, p.where(F.col("kind") == "bus_stop"), delta, "point_id", "n_bus")


TRANSIT_COUNT_NEARBY_SQL = """
WITH p AS (SELECT * FROM transit_points WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT a.point_id, (SELECT count(*) FROM p b WHERE b.kind = 'bus_stop' AND abs(b.latitude - a.latitude) <= 0.005
                     AND abs(b.longitude - a.longitude) <= 0.005)::BIGINT AS n_bus
FROM p a
"""


def within_radius(centres: DataFrame, targets: DataFrame, metres: float, centre_id: str, target_id: str) -> DataFrame:
    """(centre, target, metres) pairs within a great-circle distance, via a latitude-aware grid."""
    dlat = math.degrees(metres / EARTH_RADIUS_M) * 1.01
    both = centres.select("latitude").unionByName(targets.select("latitude"))
    max_lat = both.agg(F.max(F.abs("latitude")).alias("_m"))
    dlon = F.lit(dlat) / F.cos(F.radians(F.least(F.col("_m") + F.lit(dlat), F.lit(89.0))))

    def cells(df):
        return (df.crossJoin(F.broadcast(max_lat)).withColumn("_dlon", dlon)
                .withColumn("_cy", F.floor(F.col("latitude") / dlat))
                .withColumn("_cx", F.floor(F.col("longitude") / F.col("_dlon"))))

    offs = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
    c = (cells(centres.select(F.col(centre_id).alias("centre_id"), F.col("latitude").alias("latitude"),
                              F.col("longitude").alias("longitude")))
         .select("centre_id", F.col("latitude").alias("_lat1"), F.col("longitude").alias("_lon1"), "_cy", "_cx")
         .withColumn("_o", F.explode(offs))
         .select("centre_id", "_lat1", "_lon1", (F.col("_cy") + F.col("_o.dy")).alias("_cy"),
                 (F.col("_cx") + F.col("_o.dx")).alias("_cx")))
    t = cells(targets.select(F.col(target_id).alias("target_id"), "latitude", "longitude")).select(
        "target_id", F.col("latitude").alias("_lat2"), F.col("longitude").alias("_lon2"), "_cy", "_cx")
    j = c.join(t, ["_cy", "_cx"]).withColumn(
        "metres", haversine_m(F.col("_lat1"), F.col("_lon1"), F.col("_lat2"), F.col("_lon2")))
    return j.where(F.col("metres") <= metres).select("centre_id", "target_id", "metres")


def transit_within_radius(spark: SparkSession, data_dir: str, metres: float = 500.0) -> DataFrame:
    """Lifts within 500 m great-circle distance of each subway station, with the distance."""
    p = _with_coords(points(spark, data_dir, ["point_id", "kind", "latitude", "longitude"]))
    return within_radius(p.where(F.col("kind") == "subway"), p.where(F.col("kind") == "lift"), metres,
                         "point_id", "point_id")


TRANSIT_WITHIN_RADIUS_SQL = """
WITH p AS (SELECT * FROM transit_points WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
d AS (
  SELECT c.point_id AS centre_id, t.point_id AS target_id,
         pow(sin(radians(t.latitude - c.latitude) / 2), 2)
           + cos(radians(c.latitude)) * cos(radians(t.latitude)) * pow(sin(radians(t.longitude - c.longitude) / 2), 2) AS a
  FROM p c, p t WHERE c.kind = 'subway' AND t.kind = 'lift')
SELECT centre_id, target_id, 2 * 6371000.0 * atan2(sqrt(a), sqrt(1 - a)) AS metres FROM d
WHERE 2 * 6371000.0 * atan2(sqrt(a), sqrt(1 - a)) <= 500
"""


def transit_wkt_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longitude and latitude parsed from ``POINT(x y)`` text (null when it does not parse)."""
    p = points(spark, data_dir, ["point_id", "geom_wkt"]).where(F.col("geom_wkt").isNotNull())
    return p.select("point_id", point_lon(F.col("geom_wkt")).alias("lon"), point_lat(F.col("geom_wkt")).alias("lat"))


TRANSIT_WKT_COORDINATES_SQL = r"""
SELECT point_id,
       try_cast(regexp_extract(geom_wkt, '^\s*POINT\s*\(\s*(\S+)\s+(\S+)\s*\)\s*$', 1) AS DOUBLE) AS lon,
       try_cast(regexp_extract(geom_wkt, '^\s*POINT\s*\(\s*(\S+)\s+(\S+)\s*\)\s*$', 2) AS DOUBLE) AS lat
FROM transit_points WHERE geom_wkt IS NOT NULL
"""


def transit_block_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """One population row per region code (first block by point id) with a district_neighbourhood key."""
    b = points(spark, data_dir, ["point_id", "kind", "region_code", "district", "neighbourhood", "population"])
    first = first_per_key(b.where(F.col("kind") == "block"), ["region_code"], [F.col("point_id")])
    return first.select("region_code", F.concat(F.col("district"), F.lit("_"), F.col("neighbourhood")).alias("area_key"),
                        "population")


TRANSIT_BLOCK_KEYS_SQL = """
SELECT region_code, district || '_' || neighbourhood AS area_key, population
FROM (SELECT *, row_number() OVER (PARTITION BY region_code ORDER BY point_id) AS rn FROM transit_points WHERE kind = 'block')
WHERE rn = 1
"""


def transit_mobility_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         delta: float = 0.005) -> DataFrame:
    """Per residential block: nearby subway points and the mobility-disadvantage index; CSV per district."""
    p = _with_coords(points(spark, data_dir, ["point_id", "kind", "region_code", "district", "latitude", "longitude",
                                              "elderly_ratio", "disability_ratio"]))
    blocks = first_per_key(p.where(F.col("kind") == "block"), ["region_code"], [F.col("point_id")])
    sub = box_counts(blocks, p.where(F.col("kind") == "subway"), delta, "point_id", "subway")
    elev = box_counts(blocks, p.where(F.col("kind") == "subway_elevator"), delta, "point_id", "sub_elevator")
    j = blocks.join(sub, "point_id").join(elev, "point_id")
    index = (F.col("elderly_ratio") + F.col("disability_ratio")) / (F.col("subway") + F.col("sub_elevator") + F.lit(1e-6))
    out = j.select("region_code", "district", "subway", "sub_elevator", index.alias("index")).withColumn(
        "log_index", F.log1p("index"))
    # One task per district, and so one file.
    write_csv(out.repartition("district"), out_dir or output_dir(spark, "transit_mobility_job"), partition_by=["district"])
    return out


TRANSIT_MOBILITY_JOB_SQL = """
WITH p AS (SELECT * FROM transit_points WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY region_code ORDER BY point_id) AS rn FROM p WHERE kind = 'block')
      WHERE rn = 1),
c AS (
  SELECT b.region_code, b.district, b.elderly_ratio, b.disability_ratio,
         (SELECT count(*) FROM p s WHERE s.kind = 'subway' AND abs(s.latitude - b.latitude) <= 0.005
            AND abs(s.longitude - b.longitude) <= 0.005)::BIGINT AS subway,
         (SELECT count(*) FROM p s WHERE s.kind = 'subway_elevator' AND abs(s.latitude - b.latitude) <= 0.005
            AND abs(s.longitude - b.longitude) <= 0.005)::BIGINT AS sub_elevator
  FROM b)
SELECT region_code, district, subway, sub_elevator,
       (elderly_ratio + disability_ratio) / (subway + sub_elevator + 1e-6) AS index,
       ln(1 + (elderly_ratio + disability_ratio) / (subway + sub_elevator + 1e-6)) AS log_index
FROM c
"""


SERVICE_KINDS = ["subway", "subway_elevator", "bus_stop", "lift"]


def transit_nearest_service_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                far_metres: float = 500.0) -> DataFrame:
    """For each residential block the nearest service of every kind, and per district the residents far from it.

    ``<out>/far_residents`` sums the population of blocks over ``far_metres`` from a kind of service; where there is no such
    service at all, everybody counts as far from it.
    """
    out = out_dir or output_dir(spark, "transit_nearest_service_job")
    placed = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    p = points(spark, data_dir, ["point_id", "kind", "region_code", "district", "population", "latitude", "longitude"]).where(placed)
    blocks = first_per_key(p.where(F.col("kind") == "block"), ["region_code"], [F.col("point_id")])
    services = p.where(F.col("kind").isin(SERVICE_KINDS)).select("point_id", "kind", "latitude", "longitude")
    nearest = nearest_points(blocks, services, "point_id", "point_id", "kind", f"{out}/cubes")
    every = blocks.withColumn("kind", F.explode(F.array(*[F.lit(kind) for kind in SERVICE_KINDS])))
    (every.join(nearest, ["point_id", "kind"], "left").select("region_code", "kind", "district", "nearest_id", "metres", "population")
     .write.mode("overwrite").parquet(f"{out}/nearest"))
    found = spark.read.parquet(f"{out}/nearest")
    far = F.col("metres").isNull() | (F.col("metres") > far_metres)
    found.groupBy("district", "kind").agg(F.coalesce(F.sum(F.when(far, F.col("population"))), F.lit(0)).alias("population")).write.mode(
        "overwrite").parquet(f"{out}/far_residents")
    return found.drop("population")


TRANSIT_NEAREST_SERVICE_SQL = """
WITH p AS (SELECT * FROM transit_points WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY region_code ORDER BY point_id) AS rn FROM p WHERE kind = 'block')
      WHERE rn = 1),
k AS (SELECT unnest(['subway', 'subway_elevator', 'bus_stop', 'lift']) AS kind),
a AS (
  SELECT b.region_code, b.district, k.kind, s.point_id,
         pow(sin(radians(s.latitude - b.latitude) / 2), 2)
           + cos(radians(b.latitude)) * cos(radians(s.latitude)) * pow(sin(radians(s.longitude - b.longitude) / 2), 2) AS a
  FROM b CROSS JOIN k LEFT JOIN p s ON s.kind = k.kind),
d AS (SELECT *, 2 * 6371000.0 * atan2(sqrt(a), sqrt(1 - a)) AS metres FROM a),
m AS (SELECT *, min(metres) OVER (PARTITION BY region_code, kind) AS least FROM d)
SELECT region_code, kind, district, min(point_id) AS nearest_id, min(metres) AS metres
FROM m WHERE metres IS NULL OR metres <= least + 0.001 GROUP BY region_code, kind, district
"""
