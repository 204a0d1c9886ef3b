"""Model-based and nearest-neighbour filling of missing values.

``model_impute`` trains any learner on the rows that have the value and predicts the rest.

``knn_mean_fill`` gives each row without the value the mean over its k nearest rows that
have it (Euclidean distance over numeric features, ties broken by id). It is exact without
comparing all pairs: candidates come from an equi-join on grid cells, searched over coarser
and coarser grids. At cell width w a row looks at its own cell and the 3^d cells around it,
so every point within distance w is among its candidates; once its k-th nearest candidate
lies within w, no unseen point can be nearer and the row is settled. Unsettled rows move on
to a grid twice as coarse. Before the search, rows with identical features keep only their k
smallest ids (the others can never be chosen), so a feature value shared by a large part of
the table adds at most k candidates per cell.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Salt buckets for the per-feature-vector top-k, so one hot vector is reduced by many tasks.
TIE_SALT = 64


def model_impute(df: DataFrame, target: str, features: list[str], learner: Callable, lo: float | None = None,
                 hi: float | None = None) -> DataFrame:
    """Rows keep ``target`` where present; elsewhere a learner fitted on those rows predicts it.

    ``learner(train, features, target)`` returns a scorer adding ``prediction``; predictions are
    clipped to ``[lo, hi]`` when given. Returns all input columns.
    """
    known = df.where(F.col(target).isNotNull())
    scorer = learner(known, features, target)
    pred = F.col("prediction").cast("double")
    if lo is not None:
        pred = F.greatest(pred, F.lit(float(lo)))
    if hi is not None:
        pred = F.least(pred, F.lit(float(hi)))
    filled = scorer(df.where(F.col(target).isNull())).withColumn(target, pred).drop("prediction")
    return known.unionByName(filled.select(*df.columns))


def _top_k_per_vector(ref: DataFrame, id_col: str, features: list[str], k: int) -> DataFrame:
    """Per distinct feature vector, the ``k`` rows with the smallest ids (two salted stages)."""
    salted = ref.withColumn("_salt", F.pmod(F.xxhash64(F.col(id_col)), F.lit(TIE_SALT)))
    w1 = Window.partitionBy(*features, "_salt").orderBy(id_col)
    stage = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*features).orderBy(id_col)
    return stage.withColumn("_r", F.row_number().over(w2)).where(F.col("_r") <= k).drop("_r")


def _cell_width(ref: DataFrame, features: list[str], rows: int, k: int) -> float:
    """Cell size at which about ``k`` rows share a cell if they are spread evenly over the features' range."""
    ends = ref.agg(*[(F.max(f) - F.min(f)).alias(f) for f in features]).first()
    spread = max([r for r in ends if r] or [1.0])
    return spread / max(1.0, rows / k) ** (1 / len(features))


def knn_mean_fill(df: DataFrame, id_col: str, features: list[str], target: str, k: int = 5,
                  base_cell: float | None = None) -> DataFrame:
    """Fill null ``target`` with the mean over the ``k`` nearest rows that have it (exact search).

    Returns ``(id, target, imputed, n_neighbours)`` for every row. Rows with a null or non-finite
    feature cannot be placed and keep a null target; with fewer than ``k`` rows to learn from, all of
    them are used. Each grid level is one equi-join; the unsettled remainder is checkpointed
    between levels so lineage stays short.
    """
    d = len(features)
    has_feats = F.lit(True)
    for f in features:
        has_feats = has_feats & (F.abs(F.col(f).cast("double")) < float("inf"))
    base = df.select(id_col, *[F.col(f).cast("double").alias(f) for f in features], F.col(target).cast("double").alias(target))
    ref = _top_k_per_vector(base.where(F.col(target).isNotNull() & has_feats), id_col, features, k)
    ref = ref.select(F.col(id_col).alias("_rid"), *[F.col(f).alias(f"_r_{f}") for f in features],
                     F.col(target).alias("_rt")).checkpoint()
    n_ref = ref.count()
    need = min(k, n_ref)
    pending = base.where(F.col(target).isNull() & has_feats).select(id_col, *features).checkpoint()
    offsets = F.array(*[F.array(*[F.lit(o) for o in off]) for off in product((-1, 0, 1), repeat=d)])
    settled: list[DataFrame] = []
    width = base_cell or _cell_width(ref, [f"_r_{f}" for f in features], n_ref, k)
    # The cells double until their neighbourhood holds the nearest rows of every pending one.
    while need and not pending.isEmpty():
        cells = [F.floor(F.col(f"_r_{f}") / width).alias(f"_c{i}") for i, f in enumerate(features)]
        grid = ref.select("*", *cells)
        around = pending.withColumn("_off", F.explode(offsets)).select(
            id_col, *features, *[(F.floor(F.col(f) / width) + F.col("_off")[i]).alias(f"_c{i}")
                                 for i, f in enumerate(features)])
        dist = F.sqrt(sum(((F.col(f) - F.col(f"_r_{f}")) ** 2 for f in features), F.lit(0.0)))
        cand = around.join(grid, [f"_c{i}" for i in range(d)]).select(id_col, "_rid", "_rt", dist.alias("_d"))
        rank = Window.partitionBy(id_col).orderBy("_d", "_rid")
        top = cand.withColumn("_n", F.row_number().over(rank)).where(F.col("_n") <= need)
        summary = top.groupBy(id_col).agg(F.avg("_rt").alias(target), F.count(F.lit(1)).alias("n_neighbours"),
                                          F.max("_d").alias("_kth"))
        done = summary.where((F.col("n_neighbours") >= need) & (F.col("_kth") <= width)).drop("_kth").checkpoint()
        settled.append(done)
        pending = pending.join(done.select(id_col), id_col, "left_anti").checkpoint()
        width *= 2.0
    filled = settled[0] if settled else None
    for part in settled[1:]:
        filled = filled.unionByName(part)
    out = base.select(id_col, target)
    if filled is None:
        return out.withColumns({"imputed": F.lit(False), "n_neighbours": F.lit(None).cast("bigint")})
    return (out.join(filled.withColumnRenamed(target, "_fill"), id_col, "left")
            .select(id_col, F.coalesce(F.col(target), F.col("_fill")).alias(target),
                    (F.col(target).isNull() & F.col("_fill").isNotNull()).alias("imputed"),
                    F.col("n_neighbours").cast("bigint").alias("n_neighbours")))


def repair_sensor(df: DataFrame, key: str, bad_keys: list, col: str, gate: str, features: list[str],
                  learner: Callable) -> DataFrame:
    """Overwrite ``col`` for ``bad_keys`` with a model trained on the healthy keys' gated rows.

    The learner fits ``col`` from ``features`` on rows of other keys where ``gate`` is true
    (for example daylight). Bad keys get the prediction floored at 0 where ``gate`` holds and 0
    elsewhere; all other rows are unchanged.
    """
    bad = F.col(key).isin(*bad_keys)
    healthy = df.where(~bad & F.col(gate) & F.col(col).isNotNull())
    scorer = learner(healthy, features, col)
    fixed = scorer(df.where(bad)).withColumn(
        col, F.when(F.col(gate), F.greatest(F.col("prediction").cast("double"), F.lit(0.0))).otherwise(F.lit(0.0))
    ).drop("prediction")
    return df.where(~bad).unionByName(fixed.select(*df.columns))


def predict_covariate(train: DataFrame, test: DataFrame, col: str, gate: str, features: list[str],
                      learner: Callable, lo: float | None = 0.0, hi: float | None = None) -> DataFrame:
    """Add ``col`` to ``test`` (which lacks it) from a model fitted on ``train``'s gated rows.

    0 where ``gate`` is false; otherwise the prediction clipped to ``[lo, hi]``.
    """
    scorer = learner(train.where(F.col(gate) & F.col(col).isNotNull()), features, col)
    p = F.col("prediction").cast("double")
    if lo is not None:
        p = F.greatest(p, F.lit(float(lo)))
    if hi is not None:
        p = F.least(p, F.lit(float(hi)))
    return scorer(test).withColumn(col, F.when(F.col(gate), p).otherwise(F.lit(0.0))).drop("prediction")
