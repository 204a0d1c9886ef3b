"""Choosing learners and settings by cross-validation, and reusing stored settings.

Every (candidate, fold) fit is an independent Spark job; all of them are submitted
concurrently from a thread pool, the way MLlib's cross-validator uses ``parallelism``.
Candidates are seeded random draws from a discrete space, so a search is reproducible.
"""

from __future__ import annotations

import hashlib
import json
import random
from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.operators.metrics import regression_metrics
from plinth.operators.stacking import Learner, map_concurrently

# Metrics where a larger value is better; the rest are errors.
HIGHER_IS_BETTER = {"r2", "score", "pearson"}


def cv_metrics(df: DataFrame, features: list[str], target: str, fold_col: str, learner: Learner,
               folds: list[int] | None = None) -> dict:
    """Out-of-fold regression metrics of one learner (fits per fold run concurrently)."""
    folds = folds if folds is not None else sorted(r[0] for r in df.select(fold_col).distinct().collect())

    def one(f):
        scorer = learner(df.where(F.col(fold_col) != f), features, target)
        return scorer(df.where(F.col(fold_col) == f)).select(F.col(target).cast("double").alias("y"),
                                                              F.col("prediction").cast("double").alias("p"))
    parts = map_concurrently(one, folds)
    oof = parts[0]
    for p in parts[1:]:
        oof = oof.unionByName(p)
    return regression_metrics(oof, "y", "p").first().asDict()


def compare_learners(df: DataFrame, features: list[str], target: str, fold_col: str,
                     learners: dict[str, Learner], metric: str = "r2") -> tuple[DataFrame, str, Callable]:
    """Rank learners by out-of-fold ``metric`` and refit the best on all rows.

    Returns the ranking ``(learner, <metrics...>, rank)``, the best learner's name and its
    refitted scorer. Ties go to the learner listed first.
    """
    names = list(learners)
    results = map_concurrently(lambda n: cv_metrics(df, features, target, fold_col, learners[n]), names)
    sign = -1.0 if metric in HIGHER_IS_BETTER else 1.0
    order = sorted(range(len(names)), key=lambda i: (sign * float(results[i][metric]), i))
    rows = [{"learner": names[i], **{k: float(v) if v is not None else None for k, v in results[i].items()},
             "rank": r + 1} for r, i in enumerate(order)]
    spark = df.sparkSession
    ranking = spark.createDataFrame(rows)
    best = names[order[0]]
    return ranking, best, learners[best](df, features, target)


def search_parameters(df: DataFrame, features: list[str], target: str, fold_col: str,
                      make_learner: Callable[[dict], Learner], space: dict[str, list], trials: int = 8,
                      seed: int = 42, metric: str = "rmse") -> DataFrame:
    """Cross-validate ``trials`` seeded random settings from a discrete ``space``.

    Returns the trials frame ``(number, params, value, state)``: ``params`` is JSON, ``value``
    the out-of-fold ``metric``, ``state`` 'COMPLETE' or 'FAIL'. Settings are drawn without
    repeats; a space smaller than ``trials`` is searched whole.
    """
    keys = sorted(space)
    grid = [dict(zip(keys, vals)) for vals in product(*[space[k] for k in keys])]
    picks = random.Random(seed).sample(grid, min(trials, len(grid)))

    def run(params):
        try:
            return float(cv_metrics(df, features, target, fold_col, make_learner(params))[metric]), "COMPLETE"
        except Exception:
            return None, "FAIL"
    done = map_concurrently(run, picks)
    rows = [(i, json.dumps(p, sort_keys=True), v, s) for i, (p, (v, s)) in enumerate(zip(picks, done))]
    return df.sparkSession.createDataFrame(rows, "number int, params string, value double, state string")


def feature_key(features: list[str]) -> str:
    """First 8 hex digits of the MD5 of the sorted feature names joined by commas."""
    return hashlib.md5(",".join(sorted(features)).encode("utf-8")).hexdigest()[:8]


def feature_key_col(features: Column) -> Column:
    """The same key computed from an array column of feature names."""
    return F.substring(F.md5(F.array_join(F.sort_array(features), ",")), 1, 8)


def reuse_best_parameters(store: DataFrame, target: str, features: list[str], lower_is_better: bool = True) -> dict | None:
    """Best stored settings for this target and feature set, or None when nothing matches.

    ``store`` holds ``(target, feature_key, params, value)`` rows; ties go to the earliest row
    order given by ``params`` text.
    """
    rows = store.where((F.col("target") == target) & (F.col("feature_key") == feature_key(features))
                       & F.col("value").isNotNull())
    key = F.struct(F.col("value") if lower_is_better else -F.col("value"), F.col("params"))
    best = rows.agg(F.min_by("params", key).alias("p")).first()["p"]
    return json.loads(best) if best is not None else None


def store_parameters(spark: SparkSession, path: str, target: str, features: list[str], trials: DataFrame) -> None:
    """Append a search's completed trials to a settings store keyed by target and feature set."""
    trials.where(F.col("state") == "COMPLETE").select(
        F.lit(target).alias("target"), F.lit(feature_key(features)).alias("feature_key"), "params", "value"
    ).write.mode("append").parquet(path)
