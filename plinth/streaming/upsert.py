"""Merging late and repeated deliveries into a keyed table, restartably.

The target is Parquet partitioned by day. A merge reads only the days a batch touches,
unions them with the batch, keeps the newest row per key and overwrites just those day
partitions (dynamic partition overwrite). Re-applying a delivery leaves the table unchanged,
and a replayed micro-batch rewrites the same days with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.operators.rows import materialize
from plinth.session import output_dir
from plinth.sources.files import path_exists
from plinth.sources.tables import table_path
from plinth.streaming.files import file_stream, run_available


def merge_into(spark: SparkSession, batch: DataFrame, target: str, key: list[str], day_col: str,
               order_col: str | None = None) -> None:
    """Upsert ``batch`` into the day-partitioned ``target``: one row per key, newest delivery wins.

    The target is read with the batch's schema, so a day that is no number stays text. Only a
    target that does not exist yet counts as empty; any other problem in reading it is an error.
    """
    cols = [c for c in batch.columns if c != order_col]
    newest = F.col(order_col) if order_col else F.lit(0)
    both = batch.select(*cols, F.lit(1).alias("_incoming"), newest.alias("_order"))
    if path_exists(spark, target):
        days = batch.select(F.col(day_col).alias("_day")).distinct()
        current = (spark.read.schema(batch.select(*cols).schema).parquet(target)
                   .join(days, F.col(day_col).eqNullSafe(F.col("_day")), "left_semi"))
        both = both.unionByName(current.select(*cols, F.lit(0).alias("_incoming"), F.lit(None).cast(
            both.schema["_order"].dataType).alias("_order")))
    # A partial aggregate keeps one row per key and task before the shuffle, however often a key repeats.
    row = F.max_by(F.struct(*cols), F.struct("_incoming", "_order")).alias("_row")
    merged = both.groupBy(*key).agg(row).select("_row.*")
    # The merge reads the partitions it replaces, so cut the lineage before writing.
    merged = materialize(merged)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(day_col).parquet(target))


def meter_late_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      bytes_per_batch: int = 8 << 30) -> DataFrame:
    """Merge meter deliveries into a keyed hourly table; returns the table (one row per key)."""
    out = out_dir or output_dir(spark, "meter_late_upsert")
    target = f"{out}/table"
    key = ["building_num", "date_text"]

    def write(batch: DataFrame, batch_id: int) -> None:
        b = batch.withColumn("day", F.substring("date_text", 1, 8))
        merge_into(batch.sparkSession, b, target, key, "day", order_col="_delivery")

    # Later files hold newer deliveries.
    stream = file_stream(spark, table_path(data_dir, "meter_readings"), bytes_per_batch).select(
        "*", F.struct("_metadata.file_modification_time", "_metadata.file_path").alias("_delivery"))
    run_available(stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{out}/checkpoint"))
    cols = ["num_date_time", "building_num", "date_text", "temperature", "precipitation", "windspeed",
            "humidity", "sunshine", "solar", "power_consumption"]
    return spark.read.parquet(target).select(*cols)
