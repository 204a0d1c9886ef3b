"""The nearest point of each kind for many places, however far away.

Places and points are taken as points on a unit ball in space, where the straight distance grows with the one along the
surface and neither the poles nor longitude 180 are special. Space is cut into cubes that halve their side in steps.
From the coarse cubes to the fine ones, each place keeps only those cubes that could still hold its nearest point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plinth.functions.geo import haversine_m

# Cubes at depth d have sides of 2**-d of the earth's radius: from 1,600 km down to 6 m.
DEPTHS = range(2, 21, 2)
# Straight distances within 6 mm count as equal while cubes are dropped; exact metres decide at the end.
SLACK = 1e-9
AXES = ("x", "y", "z")


def _on_ball(df: DataFrame) -> DataFrame:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return df.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cube(depth: Column) -> list[Column]:
    """Whole-number position of a point's cube; a cube four times as wide has a quarter of it."""
    return [F.floor((F.col(axis) + 1) * F.pow(F.lit(2.0), depth)).alias(f"c{axis}") for axis in AXES]


def _to_cube(depth: int) -> Column:
    """Straight distance from a place to the nearest side of a cube, 0 inside it."""
    side = 2.0 ** -depth
    gaps = []
    for axis in AXES:
        low = F.col(f"c{axis}") * side - 1
        gaps.append(F.greatest(low - F.col(axis), F.col(axis) - low - side, F.lit(0.0)))
    return F.sqrt(gaps[0] * gaps[0] + gaps[1] * gaps[1] + gaps[2] * gaps[2])


def _to_sample() -> Column:
    """Straight distance from a place to the point that stands for a cube."""
    gaps = [F.col(axis) - F.col(f"sample.{axis}") for axis in AXES]
    return F.sqrt(gaps[0] * gaps[0] + gaps[1] * gaps[1] + gaps[2] * gaps[2])


def nearest_points(places: DataFrame, points: DataFrame, place_id: str, point_id: str, kind: str, scratch: str,
                   same_metres: float = 0.001) -> DataFrame:
    """(place, kind, nearest_id, metres) for every kind of which there is a point.

    Both frames hold ``latitude`` and ``longitude`` within their ranges. Of points within ``same_metres`` of the least
    distance, the smallest id is named. The cubes that hold points are written to ``scratch`` once, for all depths.

    Only the coarsest cubes, at most a few hundred of each kind, are compared with all places. After that, each place looks
    into the parts of the cubes that it kept. Points at the very same spot count as one.
    """
    spark = places.sparkSession
    spots = _on_ball(points.groupBy(kind, "latitude", "longitude").agg(F.min(point_id).alias("nearest_id")))
    levels = spots.withColumn("depth", F.explode(F.array(*[F.lit(d) for d in DEPTHS])))
    (levels.select(kind, "depth", *_cube(F.col("depth")), F.struct(*AXES).alias("point"))
     .groupBy("depth", kind, *[f"c{a}" for a in AXES]).agg(F.min("point").alias("sample"))
     .write.mode("overwrite").partitionBy("depth").parquet(scratch))
    cubes = spark.read.parquet(scratch)
    here = _on_ball(places.select(F.col(place_id).alias("_place"), "latitude", "longitude"))
    kept = None
    for depth in DEPTHS:
        level = cubes.where(F.col("depth") == depth).select(kind, "sample", *[f"c{a}" for a in AXES])
        if kept is None:
            kept = here.crossJoin(F.broadcast(level))
        else:
            inside = level.withColumns({f"p{a}": F.floor(F.col(f"c{a}") / 4) for a in AXES})
            kept = kept.select("_place", "latitude", "longitude", *AXES, kind, *[F.col(f"c{a}").alias(f"p{a}") for a in AXES]).join(
                inside, [kind, *[f"p{a}" for a in AXES]])
        reach = F.min(_to_sample()).over(Window.partitionBy("_place", kind))
        kept = kept.withColumn("reach", reach).where(_to_cube(depth) <= F.col("reach") + SLACK)
    last = spots.select(kind, "nearest_id", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"),
                        *_cube(F.lit(DEPTHS[-1])))
    found = kept.select("_place", "latitude", "longitude", kind, *[f"c{a}" for a in AXES]).join(last, [kind, *[f"c{a}" for a in AXES]])
    found = found.withColumn("metres", haversine_m(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon")))
    least = F.min("metres").over(Window.partitionBy("_place", kind))
    return (found.withColumn("least", least).where(F.col("metres") <= F.col("least") + same_metres)
            .groupBy(F.col("_place").alias(place_id), kind).agg(F.min("nearest_id").alias("nearest_id"), F.min("metres").alias("metres")))
