"""Writers: headered CSV, bounded Parquet parts, run-metric logs and quarantine folders."""

from __future__ import annotations

import json
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None, single_file: bool = False) -> str:
    """Headered UTF-8 CSV parts (one folder per value of ``partition_by`` when given).

    ``single_file`` is for outputs known to be small (one row per key of a small table).
    """
    out = df.coalesce(1) if single_file else df
    w = out.write.mode("overwrite").option("header", True).option("encoding", "UTF-8")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)
    return path


# Charsets Spark reads without the legacy Java-charset switch.
STANDARD_CHARSETS = {"UTF-8", "US-ASCII", "ISO-8859-1", "UTF-16", "UTF-16BE", "UTF-16LE", "UTF-32", "UTF-32BE",
                     "UTF-32LE"}


def read_csv(spark: SparkSession, path: str, schema: str | None = None, encoding: str = "UTF-8") -> DataFrame:
    """Headered CSV in UTF-8 (a BOM is stripped) or another charset such as ``x-windows-949``.

    Spark accepts only the standard Unicode and Latin charsets by default; for any other one
    this turns on ``spark.sql.legacy.javaCharsets`` in the session, which admits every Java charset.
    """
    if encoding.upper().replace("_", "-") not in STANDARD_CHARSETS:
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    r = spark.read.option("header", True).option("encoding", encoding)
    r = r.schema(schema) if schema else r.option("inferSchema", False)
    df = r.csv(path)
    first = df.columns[0] if df.columns else None
    if first and first.startswith("﻿"):
        df = df.withColumnRenamed(first, first.lstrip("﻿"))
    return df


def write_bounded_parquet(df: DataFrame, path: str, max_rows_per_file: int = 200_000,
                          codec: str = "snappy") -> str:
    """Rewrite a dataset as Parquet parts of at most ``max_rows_per_file`` rows each."""
    (df.write.mode("overwrite").option("maxRecordsPerFile", max_rows_per_file)
     .option("compression", codec).parquet(path))
    return path


def file_row_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows per written Parquet file, from the hidden file-metadata column."""
    return (spark.read.parquet(path).select(F.col("_metadata.file_path").alias("file_path"))
            .groupBy("file_path").agg(F.count(F.lit(1)).alias("rows")))


def append_run_metrics(spark: SparkSession, path: str, job: str, seed: int, settings: dict,
                       scores: dict) -> DataFrame:
    """Append one run row (time, job, seed, settings JSON, scores JSON) to a Parquet log."""
    row = [(job, int(time.time() * 1000), int(seed), json.dumps(settings, sort_keys=True),
            json.dumps({k: (None if v is None else float(v)) for k, v in scores.items()}, sort_keys=True))]
    df = spark.createDataFrame(row, "job string, run_ms bigint, seed bigint, settings string, scores string")
    df.write.mode("append").parquet(path)
    return df


def read_run_metrics(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_quarantine(df: DataFrame, path: str, reason_col: str = "reason") -> DataFrame:
    """Write rows with a non-null reason under ``path``, one folder per reason; return them."""
    bad = df.where(F.col(reason_col).isNotNull())
    bad.write.mode("overwrite").partitionBy(reason_col).parquet(path)
    return bad


# Charsets tried, in order, when a text file's encoding is not known.
DEFAULT_ENCODINGS = ["UTF-8", "x-windows-949"]
UNREADABLE = "\ufffd"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its file system."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def _decodes(df: DataFrame) -> bool:
    """Whether no header and no value holds the mark that stands for undecodable bytes."""
    if any(UNREADABLE in name for name in df.columns):
        return False
    marked = F.concat_ws("", *[F.col(f"`{name}`").cast("string") for name in df.columns]).contains(UNREADABLE)
    return df.where(marked).isEmpty()


def read_first_available(spark: SparkSession, paths: list[str], encodings: list[str] | None = None,
                         schema: str | None = None) -> DataFrame:
    """Read the first existing path: Parquet by its extension, otherwise headered CSV in the first
    charset that decodes all of it; Parquet is the last resort for undecodable text.

    Spark checks the whole file for each charset, so text that only appears late counts as well.
    """
    for path in paths:
        if not path_exists(spark, path):
            continue
        if path.rstrip("/").endswith(".parquet"):
            return spark.read.parquet(path)
        for encoding in encodings or DEFAULT_ENCODINGS:
            df = read_csv(spark, path, schema, encoding)
            if _decodes(df):
                return df
        return spark.read.parquet(path)
    raise FileNotFoundError(f"none of the paths exists: {paths}")


def write_json_records(df: DataFrame, path: str, key: str) -> str:
    """Store records per entity as JSON lines, one folder per ``key`` value (``key=<id>``).

    Records are written as rows, never gathered into one array per entity, so an entity
    with many records is written by many tasks.
    """
    df.repartition(key).write.mode("overwrite").partitionBy(key).json(path)
    return path


def read_json_records(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read records stored by ``write_json_records``; the key comes back from the folder names."""
    r = spark.read.schema(schema) if schema else spark.read
    return r.json(path)


def read_json_arrays(spark: SparkSession, path: str, schema: str, key: str = "id",
                     name_pattern: str = r"([^/]+)\.json$") -> DataFrame:
    """Files that each hold one JSON array of records for one entity, the entity id in the file name.

    ``schema`` describes one record; each file is parsed whole (``multiLine``) and its array
    exploded, with ``key`` taken from the file name by ``name_pattern``.
    """
    raw = spark.read.option("wholetext", True).text(path).select(
        "value", F.regexp_extract(F.col("_metadata.file_path"), name_pattern, 1).alias(key))
    recs = raw.select(key, F.explode_outer(F.from_json("value", f"array<struct<{schema}>>")).alias("_r"))
    return recs.select(key, "_r.*")
