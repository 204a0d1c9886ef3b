"""Daily load of each building, kept right while readings arrive, however late or often."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions.timeparts import parse_hour_text
from plinth.plans.outages import measured_load
from plinth.session import output_dir
from plinth.sources.files import path_exists
from plinth.sources.tables import table_path
from plinth.streaming.files import file_stream, run_available
from plinth.streaming.upsert import merge_into

SUMMARY = ("building_num bigint, day date, n_hours bigint, kwh double, peak_kwh double, peak_hour int, "
           "complete boolean")


def daily_load(readings: DataFrame) -> DataFrame:
    """Per building and day the hours with a load, their sum, the peak and its hour, and whether no hour is missing.

    ``readings`` holds ``building_num``, ``day``, ``hour`` and ``load``, which is null where nothing was measured.
    """
    # Of equal loads the earliest hour is the largest by its negative.
    peak = F.max(F.when(F.col("load").isNotNull(), F.struct("load", (-F.col("hour")).alias("hour"))))
    n_hours = F.count_distinct(F.when(F.col("load").isNotNull(), F.col("hour")))
    return readings.groupBy("building_num", "day").agg(
        n_hours.alias("n_hours"), F.sum("load").alias("kwh"), peak.alias("peak")).select(
        "building_num", "day", "n_hours", "kwh", F.col("peak.load").alias("peak_kwh"), (-F.col("peak.hour")).alias("peak_hour"),
        (F.col("n_hours") == 24).alias("complete"))


def meter_daily_load_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            bytes_per_batch: int = 8 << 30) -> DataFrame:
    """Merge deliveries of readings into a keyed store and renew the summary of the days that they touch.

    Both tables are partitioned by day and written by day, so a replayed delivery writes the same rows again, and a
    run that is stopped anywhere goes on from the last finished delivery. Returns the whole summary.
    """
    out = out_dir or output_dir(spark, "meter_daily_load_stream")
    stored, summary = f"{out}/readings", f"{out}/daily_load"

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if batch.isEmpty():
            return
        merge_into(session, batch, stored, ["num_date_time"], "day", order_col="delivery")
        days = batch.select("day").distinct()
        current = session.read.schema(batch.drop("delivery").schema).parquet(stored).join(days, "day", "left_semi")
        (daily_load(current).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day")
         .parquet(summary))

    ts = parse_hour_text("date_text")
    stream = file_stream(spark, table_path(data_dir, "meter_readings"), bytes_per_batch).select(
        "num_date_time", "building_num", F.to_date(ts).alias("day"), F.hour(ts).alias("hour"), measured_load().alias("load"),
        F.struct("_metadata.file_modification_time", "_metadata.file_path").alias("delivery")).where(F.col("day").isNotNull())
    run_available(stream.writeStream.foreachBatch(merge).option("checkpointLocation", f"{out}/checkpoint"))
    if not path_exists(spark, summary):
        return spark.createDataFrame([], SUMMARY)
    return spark.read.schema(SUMMARY).parquet(summary).select("building_num", "day", "n_hours", "kwh", "peak_kwh", "peak_hour",
                                                             "complete")


METER_DAILY_LOAD_SQL = """
WITH r AS (
  SELECT DISTINCT num_date_time, building_num, try_strptime(date_text, '%Y%m%d %H') AS ts,
         CASE WHEN power_consumption >= 0 AND NOT isnan(power_consumption) THEN power_consumption END AS load FROM meter_readings)
SELECT building_num, ts::DATE AS day, count(DISTINCT CASE WHEN load IS NOT NULL THEN hour(ts) END) AS n_hours, sum(load) AS kwh,
       max(load) AS peak_kwh, arg_max(hour(ts), (load, -hour(ts))) FILTER (WHERE load IS NOT NULL)::INT AS peak_hour,
       count(DISTINCT CASE WHEN load IS NOT NULL THEN hour(ts) END) = 24 AS complete
FROM r WHERE ts IS NOT NULL GROUP BY building_num, ts::DATE
"""
