"""Finding power outages in hourly readings and the ones that nobody has listed yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions.timeparts import parse_hour_text, week_chunk
from plinth.operators.relational import attach_scalars, flag_intervals
from plinth.operators.rows import row_index
from plinth.operators.timeseries import fill_directional
from plinth.session import output_dir
from plinth.sources.tables import read_table, table_path


def measured_load(name: str = "power_consumption") -> Column:
    """The load, or null where it is missing, NaN or negative."""
    value = F.col(name)
    return F.when(~F.isnan(value) & (value >= 0), value)


def find_outages(readings: DataFrame, windows: DataFrame) -> DataFrame:
    """One row per outage of a building: the hours with only zero loads between two hours with power.

    ``readings`` holds ``building_num``, the hour ``ts`` and ``load``. Hours without a load neither belong to an outage nor
    end it. Dead hours belong together if they follow the same live hour, which is carried to them across weeks, so a
    building's readings are never gathered in one task. ``listed`` tells whether a window holds one of the dead hours.
    """
    hours = (readings.where(F.col("ts").isNotNull() & F.col("load").isNotNull())
             .groupBy("building_num", "ts").agg(F.max("load").alias("load")))
    after = hours.withColumn("last_live", F.when(F.col("load") > 0, F.col("ts")))
    after = fill_directional(after, ["building_num"], ["ts"], ["last_live"], week_chunk("ts"), backward=False)
    dead = flag_intervals(after.where(F.col("load") == 0), windows, "building_num", "ts", out="listed")
    return dead.groupBy("building_num", "last_live").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("n_hours"),
        F.bool_or("listed").alias("listed")).drop("last_live")


def meter_outage_detection_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Outages found in the readings; the unlisted ones are also written as new outage windows.

    ``<out>/outage_windows.parquet`` has the columns of the given windows, with ids that continue theirs.
    """
    out = out_dir or output_dir(spark, "meter_outage_detection_job")
    readings = read_table(spark, data_dir, "meter_readings", ["building_num", "date_text", "power_consumption"]).select(
        "building_num", parse_hour_text("date_text").alias("ts"), measured_load().alias("load"))
    windows = read_table(spark, data_dir, "outage_windows", ["window_id", "building_num", "start_ts", "end_ts"])
    find_outages(readings, windows.drop("window_id")).write.mode("overwrite").parquet(f"{out}/outages")
    found = spark.read.parquet(f"{out}/outages")
    new = row_index(found.where(~F.col("listed")), [F.col("building_num"), F.col("start_ts")], name="place")
    new = attach_scalars(new, windows.agg(F.coalesce(F.max("window_id"), F.lit(0)).alias("last_id")))
    new.select((F.col("last_id") + 1 + F.col("place")).alias("window_id"), "building_num", "start_ts", "end_ts",
               F.lit("outage").alias("reason")).write.mode("overwrite").parquet(table_path(out, "outage_windows"))
    return found


METER_OUTAGE_DETECTION_SQL = """
WITH h AS (
  SELECT building_num, try_strptime(date_text, '%Y%m%d %H') AS ts, max(power_consumption) AS load FROM meter_readings
  WHERE power_consumption >= 0 AND NOT isnan(power_consumption) GROUP BY ALL),
g AS (
  SELECT *, count(*) FILTER (WHERE load > 0) OVER (PARTITION BY building_num ORDER BY ts) AS n_live FROM h WHERE ts IS NOT NULL),
d AS (
  SELECT building_num, ts, n_live, EXISTS (SELECT 1 FROM outage_windows w WHERE w.building_num = g.building_num
                                           AND g.ts BETWEEN w.start_ts AND w.end_ts) AS listed
  FROM g WHERE load = 0)
SELECT building_num, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_hours, bool_or(listed) AS listed
FROM d GROUP BY building_num, n_live
"""
