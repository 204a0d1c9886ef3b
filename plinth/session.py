"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and partition counts from
# runtime sizes, and a fixed UTC session zone keeps zone-free timestamps stable.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoints go when nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "plinth",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, registered with the context."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    return spark.sparkContext.getCheckpointDir()


def ensure_local_checkpoint_dir(spark: SparkSession) -> str:
    """Use the configured checkpoint folder; only when none is set, make a scratch one.

    Clusters must set ``spark.checkpoint.dir`` to shared storage; the scratch fallback
    exists for single-machine runs and tests.
    """
    existing = checkpoint_dir(spark)
    if existing:
        return existing
    scratch = tempfile.mkdtemp(prefix="plinth-ckpt-")
    spark.conf.set("spark.checkpoint.dir", scratch)
    spark.sparkContext.setCheckpointDir(scratch)
    return scratch


def output_dir(spark: SparkSession, job: str) -> str:
    """A fresh per-run folder for a job's outputs, under the shared checkpoint folder.

    Spark writers create the folder; the unique suffix keeps reruns from touching older output.
    Without a configured folder, a local-mode session gets a scratch one; a cluster session
    must name shared storage in ``spark.checkpoint.dir``.
    """
    base = require_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/outputs/{job}/run-{uuid.uuid4().hex[:12]}"


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; a scratch folder is made only for a local-mode session."""
    existing = checkpoint_dir(spark)
    if existing:
        return existing
    if spark.sparkContext.master.startswith("local"):
        return ensure_local_checkpoint_dir(spark)
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
