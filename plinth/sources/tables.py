"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet``; selecting columns here lets the scan prune them."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df
