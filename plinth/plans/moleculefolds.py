"""Validation of molecule models without leaks between copies of a structure, and a comparison of models on it."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.operators.models import FEATURES, assemble, fit_even_forest, predict
from plinth.operators.splits import hash_bucket
from plinth.operators.stacking import map_concurrently
from plinth.plans.moleculefeatures import with_labels
from plinth.plans.molecules import DESCRIPTOR_COLS, atoms, molecule_descriptors
from plinth.session import output_dir, require_checkpoint_dir
from plinth.sources.tables import read_table


def structure_folds(molecules: DataFrame, graph_ids: DataFrame, folds: int = 5) -> DataFrame:
    """Fold of each molecule, the same for all with equal structure text, and what its copies measured on average.

    A molecule that is not among ``graph_ids``, or has no text, is a group of its own. The copies' mean comes from exact
    decimal sums less the molecule's own value, so that value cannot show in it.
    """
    known = graph_ids.select(F.col("graph_id").alias("ID")).distinct().withColumn("has_atoms", F.lit(True))
    # Text and id never meet in one column, so an id that looks like a structure does no harm.
    text = F.when(F.col("has_atoms"), F.col("Canonical_Smiles"))
    value = F.when(~F.isnan("Inhibition"), F.col("Inhibition")).try_cast("decimal(38,15)")
    rows = molecules.join(known, "ID", "left").select(
        "ID", F.coalesce(text, F.lit("")).alias("text"), F.when(text.isNull(), F.col("ID")).alias("alone"), value.alias("value"))
    same = F.struct(F.col("text"), F.coalesce("alone", F.lit("")), F.col("alone").isNull())
    rows = rows.withColumn("structure", same)
    groups = rows.groupBy("structure").agg(F.min("ID").alias("group_id"), F.count(F.lit(1)).alias("n"),
                                           F.sum("value").alias("total"), F.count("value").alias("n_values"))
    others = F.col("n_values") - F.col("value").isNotNull().cast("int")
    rest = (F.col("total") - F.coalesce("value", F.lit(0))).cast("double")
    return rows.join(groups, "structure").select(
        "ID", "group_id", (F.col("n") - 1).alias("n_copies"), hash_bucket(F.col("group_id"), modulus=folds).cast("int").alias("fold"),
        F.when(others > 0, rest / others).alias("copies_inhibition"))


def molecule_leak_free_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folds that keep copies of a structure together, with the mean inhibition of each molecule's copies."""
    return structure_folds(read_table(spark, data_dir, "molecules"), atoms(spark, data_dir, ["graph_id"]))


MOLECULE_LEAK_FREE_FOLDS_SQL = """
WITH m AS (
  SELECT ID, CASE WHEN ID IN (SELECT graph_id FROM atoms) THEN Canonical_Smiles END AS text,
         CASE WHEN NOT isnan(Inhibition) THEN Inhibition END AS v FROM molecules),
c AS (
  SELECT a.ID, least(a.ID, min(b.ID)) AS group_id, count(b.ID) AS n_copies, avg(b.v) AS copies_inhibition
  FROM m a LEFT JOIN m b ON a.text = b.text AND a.ID <> b.ID GROUP BY a.ID)
SELECT ID, group_id, n_copies, (('0x' || substr(sha256('v1:' || group_id), 1, 8))::UBIGINT % 5)::INT AS fold, copies_inhibition
FROM c
"""


def _linear(penalty: float, lasso: float):
    """Linear regression; ``lasso`` is the share of the penalty on absolute weights, the rest is on their squares."""
    def fit(train: DataFrame, seed: int):
        model = LinearRegression(featuresCol=FEATURES, labelCol="Inhibition", regParam=penalty, elasticNetParam=lasso)
        return Pipeline(stages=[assemble(DESCRIPTOR_COLS), model]).fit(train)
    return fit


def _forest(train: DataFrame, seed: int):
    return fit_even_forest(train, DESCRIPTOR_COLS, "Inhibition", seed=seed)


def _boosted(train: DataFrame, seed: int):
    # Every tree sees all rows and features, so the order of the rows changes nothing.
    model = GBTRegressor(featuresCol=FEATURES, labelCol="Inhibition", maxDepth=4, maxIter=20, stepSize=0.1, seed=seed)
    return Pipeline(stages=[assemble(DESCRIPTOR_COLS), model]).fit(train)


MODELS = {"linear": _linear(0.0, 0.0), "ridge": _linear(1.0, 0.0), "lasso": _linear(1.0, 1.0), "forest": _forest,
          "boosted": _boosted}


def compare_models(labelled: DataFrame, seed: int = 42) -> DataFrame:
    """Predictions of every model for each row of ``labelled``, from fits without the row's ``fold``.

    All fits run side by side. If there is no other fold to learn from, the prediction is 0.
    """
    folds = sorted(row.fold for row in labelled.select("fold").distinct().collect())

    def fit(task: tuple[str, int]):
        name, fold = task
        return MODELS[name](labelled.where(F.col("fold") != fold), seed)

    tasks = [(name, fold) for fold in folds for name in MODELS] if len(folds) > 1 else []
    fitted = dict(zip(tasks, map_concurrently(fit, tasks))) if tasks else {}
    parts = []
    for fold in folds:
        rows = labelled.where(F.col("fold") == fold)
        for name in MODELS:
            rows = predict(fitted[name, fold], rows, name) if fitted else rows.withColumn(name, F.lit(0.0))
        parts.append(rows.select("ID", "fold", "Inhibition", *MODELS))
    held_out = parts[0]
    for part in parts[1:]:
        held_out = held_out.unionByName(part)
    return held_out


def rank_models(held_out: DataFrame) -> list[tuple]:
    """(learner, n, r2, rmse, rank, chosen) by falling r2, ties by name; r2 is null if all labels are equal."""
    y = F.col("Inhibition")
    sums = held_out.agg(F.count(y).alias("n"), F.min(y).alias("least"), F.max(y).alias("most"), (F.var_pop(y) * F.count(y)).alias("spread"),
                        *[F.sum((y - F.col(name)) * (y - F.col(name))).alias(name) for name in MODELS]).head()
    varied = sums.n > 0 and sums.least < sums.most
    scores = {name: 1 - sums[name] / sums.spread if varied else None for name in MODELS}
    order = sorted(MODELS, key=lambda name: (-(scores[name] if varied else 0.0), name))
    return [(name, sums.n, scores[name], (sums[name] / sums.n) ** 0.5 if sums.n else None, rank, rank == 1)
            for rank, name in enumerate(order, 1)]


def molecule_model_comparison_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Rank five kinds of model by how well they predict molecules whose structure they have not seen.

    Writes the held-out predictions, the best model, refitted on all labelled molecules, and its predictions for the
    unlabelled ones. Without labelled molecules there is nothing to fit, and only the ranking by name is returned.
    """
    out = out_dir or output_dir(spark, "molecule_model_comparison_job")
    require_checkpoint_dir(spark)
    features = molecule_descriptors(spark, data_dir).fillna({"frac_sp3_c": 0.0})
    rows = with_labels(spark, data_dir, features).join(molecule_leak_free_folds(spark, data_dir).select("ID", "fold"), "ID")
    rows = rows.select("ID", "fold", "Inhibition", *[F.col(name).cast("double").alias(name) for name in DESCRIPTOR_COLS]).checkpoint()
    labelled, unlabelled = rows.where(F.col("Inhibition").isNotNull()), rows.where(F.col("Inhibition").isNull())
    schema = "learner string, n bigint, r2 double, rmse double, rank int, chosen boolean"
    if labelled.isEmpty():
        return spark.createDataFrame([(name, 0, None, None, rank, rank == 1) for rank, name in enumerate(sorted(MODELS), 1)], schema)
    compare_models(labelled, seed).write.mode("overwrite").parquet(f"{out}/held_out")
    ranking = rank_models(spark.read.parquet(f"{out}/held_out"))
    best = MODELS[ranking[0][0]](labelled, seed)
    best.write().overwrite().save(f"{out}/model")
    predict(best, unlabelled).select("ID", F.col("prediction").alias("Inhibition")).write.mode("overwrite").parquet(f"{out}/predictions")
    return spark.createDataFrame(ranking, schema)
