"""What a log of model-search trials says: the best trial of each family, and settings to reuse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.sources.tables import read_table


def _counts() -> Column:
    """A trial counts when it is complete and its score is a finite number."""
    return F.coalesce((F.col("state") == "COMPLETE") & (F.abs("score") < float("inf")), F.lit(False))


def _best(*fields: str) -> Column:
    """Fields of the counting trial with the highest score, the earliest on ties; one partial aggregate."""
    order = F.when(_counts(), F.struct(F.col("score"), -F.col("trial_id")))
    return F.max_by(F.when(_counts(), F.struct(*fields)), order)


def model_best_per_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best completed trial of each model family, with the number of trials that it won against."""
    trials = read_table(spark, data_dir, "model_trials").where(_counts())
    best = trials.groupBy("model").agg(_best("trial_id", "score", "params").alias("best"), F.count(F.lit(1)).alias("n_trials"))
    return best.select("model", "best.*", "n_trials")


MODEL_BEST_PER_FAMILY_SQL = """
SELECT model, trial_id, score, params, n_trials FROM (
    SELECT *, row_number() OVER (PARTITION BY model ORDER BY score DESC, trial_id) AS place,
           count(*) OVER (PARTITION BY model) AS n_trials
    FROM model_trials WHERE state = 'COMPLETE' AND isfinite(score))
WHERE place = 1
"""


def feature_signature(features: Column) -> Column:
    """Eight hex digits that name a set of features, whatever their order."""
    return F.substring(F.md5(F.array_join(F.sort_array(F.array_compact(features)), ",")), 1, 8)


def model_settings_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best known settings per target and feature set; without any, a new run must search."""
    trials = read_table(spark, data_dir, "model_trials")
    best = (trials.groupBy("target", feature_signature(F.col("features")).alias("feature_sig"))
            .agg(_best("trial_id", "model", "score", "params").alias("best"), F.count_if(_counts()).alias("n_trials")))
    return best.select("target", "feature_sig", "best.*", "n_trials", (F.col("n_trials") == 0).alias("must_search"))


MODEL_SETTINGS_REGISTRY_SQL = """
WITH t AS (
    SELECT *, substr(md5(array_to_string(list_sort(list_filter(features, lambda f: f IS NOT NULL)), ',')), 1, 8) AS feature_sig,
           coalesce(state = 'COMPLETE' AND isfinite(score), false) AS counts
    FROM model_trials),
r AS (
    SELECT *, row_number() OVER (PARTITION BY target, feature_sig ORDER BY counts DESC, score DESC, trial_id) AS place,
           count(*) FILTER (counts) OVER (PARTITION BY target, feature_sig) AS n_trials
    FROM t)
SELECT target, feature_sig, CASE WHEN counts THEN trial_id END AS trial_id, CASE WHEN counts THEN model END AS model,
       CASE WHEN counts THEN score END AS score, CASE WHEN counts THEN params END AS params, n_trials,
       n_trials = 0 AS must_search
FROM r WHERE place = 1
"""
