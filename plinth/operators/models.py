"""Distributed model fitting and scoring.

Tree ensembles use MLlib (the fit is a distributed job; only the model reaches the driver).
Ridge regression is solved from Gram aggregates: one pass sums ``x xᵀ`` and ``x y``, so the
driver (or, for many groups, one small task per group) solves a d x d system whose size
depends on the number of features, never on the number of rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = "_features"


def assemble(features: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=features, outputCol=FEATURES, handleInvalid="keep")


def fit_gbt_classifier(train: DataFrame, features: list[str], label: str, weight_col: str | None = None,
                       max_depth: int = 5, max_iter: int = 40, step_size: float = 0.1,
                       subsample: float = 0.8, feature_subset: str = "0.8", seed: int = 42,
                       max_bins: int = 64) -> PipelineModel:
    """Boosted binary classifier (MLlib GBT) with optional per-row weights."""
    from pyspark.ml.classification import GBTClassifier
    gbt = GBTClassifier(featuresCol=FEATURES, labelCol=label, maxDepth=max_depth, maxIter=max_iter,
                        stepSize=step_size, subsamplingRate=subsample, featureSubsetStrategy=feature_subset,
                        seed=seed, maxBins=max_bins)
    if weight_col:
        gbt.setWeightCol(weight_col)
    return Pipeline(stages=[assemble(features), gbt]).fit(train)


def fit_gbt_regressor(train: DataFrame, features: list[str], label: str, max_depth: int = 5,
                      max_iter: int = 40, step_size: float = 0.1, subsample: float = 0.8, seed: int = 42,
                      max_bins: int = 64) -> PipelineModel:
    from pyspark.ml.regression import GBTRegressor
    gbt = GBTRegressor(featuresCol=FEATURES, labelCol=label, maxDepth=max_depth, maxIter=max_iter,
                       stepSize=step_size, subsamplingRate=subsample, seed=seed, maxBins=max_bins)
    return Pipeline(stages=[assemble(features), gbt]).fit(train)


def fit_forest_regressor(train: DataFrame, features: list[str], label: str, num_trees: int = 60,
                         max_depth: int = 8, seed: int = 42) -> PipelineModel:
    from pyspark.ml.regression import RandomForestRegressor
    rf = RandomForestRegressor(featuresCol=FEATURES, labelCol=label, numTrees=num_trees, maxDepth=max_depth,
                               seed=seed)
    return Pipeline(stages=[assemble(features), rf]).fit(train)


def fit_even_forest(train: DataFrame, features: list[str], label: str, num_trees: int = 40, max_depth: int = 7,
                    feature_share: float = 0.7, seed: int = 42) -> PipelineModel:
    """Forest whose trees differ by the features that they may use, not by rows, so the order of the rows changes nothing."""
    from pyspark.ml.regression import RandomForestRegressor
    forest = RandomForestRegressor(featuresCol=FEATURES, labelCol=label, numTrees=num_trees, maxDepth=max_depth,
                                   featureSubsetStrategy=str(feature_share), bootstrap=False, seed=seed)
    return Pipeline(stages=[assemble(features), forest]).fit(train)


def predict(model: PipelineModel, df: DataFrame, out: str = "prediction") -> DataFrame:
    """Regression prediction as ``out``; helper columns are dropped."""
    res = model.transform(df)
    if out != "prediction":
        res = res.withColumnRenamed("prediction", out) if out not in df.columns else res.withColumn(out, F.col("prediction")).drop("prediction")
    return res.drop(FEATURES)


def positive_probability(model: PipelineModel, df: DataFrame, out: str = "prob") -> DataFrame:
    """Probability of class 1 from a binary classifier pipeline."""
    res = model.transform(df)
    return res.withColumn(out, vector_to_array("probability")[1]).drop(FEATURES, "rawPrediction", "probability",
                                                                          "prediction")


def feature_importances(model: PipelineModel, features: list[str]) -> list[tuple[str, float]]:
    imp = model.stages[-1].featureImportances.toArray()
    return list(zip(features, [float(x) for x in imp]))


# --------------------------------------------------------------------------- ridge from Gram sums

def _gram_aggs(features: list[str], target: str) -> list[Column]:
    x = [F.col(f).cast("double") for f in features]
    y = F.col(target).cast("double")
    aggs = [F.count(F.lit(1)).cast("double").alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy")]
    aggs += [F.sum(xi).alias(f"sx{i}") for i, xi in enumerate(x)]
    aggs += [F.sum(xi * y).alias(f"sxy{i}") for i, xi in enumerate(x)]
    aggs += [F.sum(x[i] * x[j]).alias(f"sxx{i}_{j}") for i in range(len(x)) for j in range(i, len(x))]
    return aggs


def _solve(row: dict, d: int, alpha: float) -> tuple[float, np.ndarray]:
    n = row["n"]
    if not n:
        return 0.0, np.zeros(d)
    sx = np.array([row[f"sx{i}"] for i in range(d)], dtype=float)
    sxy = np.array([row[f"sxy{i}"] for i in range(d)], dtype=float)
    sxx = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            sxx[i, j] = sxx[j, i] = row[f"sxx{i}_{j}"]
    mu, ybar = sx / n, row["sy"] / n
    cxx = sxx - n * np.outer(mu, mu)
    cxy = sxy - n * mu * ybar
    # Penalise in standardised units so alpha means the same for every feature scale.
    scale = np.sqrt(np.maximum(np.diag(cxx) / max(n, 1.0), 1e-12))
    a = cxx / np.outer(scale, scale) + alpha * np.eye(d)
    beta_s = np.linalg.solve(a, cxy / scale)
    beta = beta_s / scale
    return float(ybar - mu @ beta), beta


def fit_ridge(train: DataFrame, features: list[str], target: str, alpha: float = 1.0) -> dict:
    """Ridge regression (intercept not penalised) from one aggregate pass. Rows with nulls are skipped."""
    clean = train.dropna(subset=[*features, target])
    row = clean.agg(*_gram_aggs(features, target)).first().asDict()
    b0, beta = _solve({k: (v or 0.0) for k, v in row.items()}, len(features), alpha)
    return {"features": features, "intercept": b0, "coef": [float(b) for b in beta]}


def predict_ridge(df: DataFrame, model: dict, out: str = "prediction") -> DataFrame:
    expr = F.lit(model["intercept"])
    for f, b in zip(model["features"], model["coef"]):
        expr = expr + F.lit(b) * F.col(f).cast("double")
    return df.withColumn(out, expr)


def _moments(sums: dict, size: int) -> np.ndarray:
    """Cross-products of (1, features, target), from the sums of one group of rows."""
    out = np.zeros((size + 2, size + 2))
    out[0, 0], out[0, -1], out[-1, -1] = sums["n"], sums["sy"] or 0, sums["syy"] or 0
    for i in range(size):
        out[0, i + 1], out[i + 1, -1] = sums[f"sx{i}"] or 0, sums[f"sxy{i}"] or 0
        out[i + 1, i + 1:-1] = [sums[f"sxx{i}_{j}"] or 0 for j in range(i, size)]
    return np.triu(out) + np.triu(out, 1).T


def fit_ridge_by_folds(train: DataFrame, features: list[str], target: str, fold_col: str,
                       penalties: list[float]) -> tuple[float, float, list[float]]:
    """Ridge with the penalty of least squared error on held-out folds (the smallest of equals), fitted on all rows.

    Returns the penalty, the intercept and the weights. The penalty counts for the features as they are. One pass sums each
    fold; what a fold's model learns from is the total less that fold, and its error follows from the fold's own sums.
    """
    folds = [_moments(row.asDict(), len(features)) for row in
             train.groupBy(fold_col).agg(*_gram_aggs(features, target)).collect()]
    total = sum(folds, np.zeros((len(features) + 2,) * 2))

    def fit(sums: np.ndarray, penalty: float) -> np.ndarray:
        # Without rows to learn from, everything stays 0; the intercept is not penalised.
        shrink = np.diag([0.0 if sums[0, 0] else 1.0, *[penalty] * len(features)])
        return np.linalg.solve(sums[:-1, :-1] + shrink, sums[:-1, -1])

    def error(penalty: float) -> float:
        ends = [np.append(fit(total - fold, penalty), -1) for fold in folds]
        return float(sum(end @ fold @ end for end, fold in zip(ends, folds)))

    best = min(sorted(penalties), key=error)
    intercept, *weights = fit(total, best).tolist()
    return best, intercept, weights


def fit_ridge_by_group(train: DataFrame, group: list[str], features: list[str], target: str,
                       alpha: float = 1.0) -> DataFrame:
    """One ridge model per group: Gram sums per group, then one small solve per group.

    The aggregate is partial (map-side), so a group holding most rows costs no more than a
    sum; the solve runs in ``applyInPandas`` over one row per group.
    """
    d = len(features)
    gram = train.dropna(subset=[*features, target]).groupBy(*group).agg(*_gram_aggs(features, target))
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in gram.schema.fields if f.name in group]
                       + ["n_rows double", "intercept double", "coef array<double>"])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for rec in pdf.to_dict("records"):
            b0, beta = _solve({k: (0.0 if v is None or (isinstance(v, float) and np.isnan(v)) else v)
                               for k, v in rec.items()}, d, alpha)
            rows.append({**{g: rec[g] for g in group}, "n_rows": rec["n"], "intercept": b0, "coef": list(beta)})
        return pd.DataFrame(rows, columns=[*group, "n_rows", "intercept", "coef"])

    return gram.groupBy(*group).applyInPandas(solve, schema)


def predict_ridge_by_group(df: DataFrame, models: DataFrame, group: list[str], features: list[str],
                           out: str = "prediction") -> DataFrame:
    """Apply per-group coefficients; rows of groups without a model get null."""
    j = df.join(models.select(*group, "intercept", "coef"), group, "left")
    expr = F.col("intercept")
    for i, f in enumerate(features):
        expr = expr + F.col("coef")[i] * F.col(f).cast("double")
    return j.withColumn(out, expr).drop("intercept", "coef")


def score_rows(model: PipelineModel, df: DataFrame, id_col: str, fallback: float = 0.5,
               out: str = "prediction", classifier: bool = True) -> DataFrame:
    """Score every row; rows the model cannot score (missing, NaN or out-of-range output) get ``fallback``.

    Returns ``(id, out, flagged)`` with ``flagged`` true where the fallback was used.
    """
    scored = positive_probability(model, df, "_p") if classifier else predict(model, df, "_p")
    ok = F.col("_p").isNotNull() & ~F.isnan("_p")
    if classifier:
        ok = ok & (F.col("_p") >= 0) & (F.col("_p") <= 1)
    return scored.select(id_col, F.when(ok, F.col("_p")).otherwise(F.lit(float(fallback))).alias(out),
                         (~ok).alias("flagged"))
