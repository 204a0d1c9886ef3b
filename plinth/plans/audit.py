"""Check the keys of tables before they are joined."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plinth.operators.schema import infer_id_column, time_candidates
from plinth.sources.tables import read_table

TABLES = ["impressions", "buildings", "meter_readings", "outage_windows", "molecules", "atoms", "bonds", "stock_prices",
          "health_survey", "exam_questions", "transit_points", "personas", "model_trials", "events"]
# The id of each table by the order of candidate names. Only events has a column named like a time.
_SQL_IDS = {"impressions": "ID", "buildings": "building_num", "meter_readings": "num_date_time", "outage_windows": "window_id",
            "molecules": "ID", "atoms": "graph_id", "bonds": "graph_id", "stock_prices": "ticker", "health_survey": "ID",
            "exam_questions": "ID", "transit_points": "point_id", "personas": "product_id", "model_trials": "trial_id",
            "events": "event_id"}


def _readable(df: DataFrame, name: str) -> Column:
    """Whether a value is a time, or text that Spark reads as one."""
    kind = df.schema[name].dataType
    if isinstance(kind, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.col(name).isNotNull()
    if isinstance(kind, T.StringType):
        return F.trim(name).try_cast("timestamp").isNotNull()
    return F.lit(False)


def audit_keys(df: DataFrame, table_name: str) -> DataFrame:
    """One row: the table's likely id and time columns, its rows, its distinct ids, and whether the id is a key."""
    id_column, times = infer_id_column(df.columns), time_candidates(df.columns)
    found = df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(F.col(f"`{id_column}`")).alias("n_ids"),
                   *[F.max(_readable(df, name)).alias(f"time_{at}") for at, name in enumerate(times)])
    first = F.coalesce(*[F.when(F.col(f"time_{at}"), F.lit(name)) for at, name in enumerate(times)], F.lit(None).cast("string"))
    return found.select(F.lit(table_name).alias("table_name"), F.lit(id_column).alias("id_column"), first.alias("time_column"),
                        "n_rows", "n_ids", (F.col("n_ids") == F.col("n_rows")).alias("is_key"))


def table_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each table's id and time column by name, and whether the id identifies its rows."""
    return reduce(DataFrame.unionByName, [audit_keys(read_table(spark, data_dir, name), name) for name in TABLES])


TABLE_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{key}' AS id_column, {"'ts'" if table == 'events' else 'NULL::VARCHAR'} AS time_column, count(*) AS n_rows, "
    f"count(DISTINCT {key}) AS n_ids, count(DISTINCT {key}) = count(*) AS is_key FROM {table}"
    for table, key in _SQL_IDS.items())
