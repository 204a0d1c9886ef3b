"""Treating a folder of Parquet files as a stream of deliveries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from plinth.sources.files import is_folder


def file_stream(spark: SparkSession, path: str, bytes_per_batch: int = 8 << 30) -> DataFrame:
    """Stream Parquet deliveries in arrival order, as many files at a time as fit in ``bytes_per_batch``.

    ``path`` is a folder of part files, or a single file ``<folder>/<name>.parquet``; beside the
    latter, every later delivery named ``<name>*.parquet`` joins the stream. The schema is taken
    from the files once, so new files must share it.
    """
    schema = spark.read.parquet(path).schema
    reader = (spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
              .option("latestFirst", False))
    if is_folder(spark, path):
        return reader.parquet(path)
    name = os.path.basename(path).removesuffix(".parquet")
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(os.path.dirname(path))


def run_available(stream_writer) -> None:
    """Process everything available now, then stop (a restartable batch-style run).

    Waits as long as that takes; an error in the stream is raised here.
    """
    stream_writer.trigger(availableNow=True).start().awaitTermination()
