"""Features of molecules for models: graph convolutions, a selection by importance, and a corrected base model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.operators.encoding import select_diverse
from plinth.operators.graphs import convolve, distinct_neighbours
from plinth.operators.models import feature_importances, fit_even_forest, fit_ridge_by_folds
from plinth.operators.splits import hash_bucket
from plinth.operators.stats import count_matrix
from plinth.plans.molecules import DESCRIPTOR_COLS, atoms, bonds, descriptors, molecule_descriptors
from plinth.session import output_dir, require_checkpoint_dir
from plinth.sources.tables import read_table

# Start values of an atom's features in the graph convolutions.
START_VALUES = {"h": "hydrogens", "c": "charge", "a": "aromatic"}


def molecule_graph_convolution(spark: SparkSession, data_dir: str, rounds: int = 2) -> DataFrame:
    """Per molecule the mean of its atoms' hydrogens, charges and aromatic flags after rounds of passing them on.

    In the summed form an atom adds its neighbours' values to its own; in the normalised form it takes their sum, weighted by
    the numbers of neighbours at both ends.
    """
    nodes = atoms(spark, data_dir, ["graph_id", "node_id", "hydrogens", "charge", "aromatic"]).distinct().select(
        "graph_id", "node_id", *[F.coalesce(F.col(value).cast("double"), F.lit(0.0)).alias(f"{name}_{form}")
                                 for form in ("sum", "norm") for name, value in START_VALUES.items()])
    sums, norms = ([f"{name}_{form}" for name in START_VALUES] for form in ("sum", "norm"))
    after = convolve(nodes, distinct_neighbours(nodes, bonds(spark, data_dir, ["graph_id", "src", "dst"])), sums, norms, rounds)
    return after.groupBy("graph_id").agg(*[F.avg(name).alias(name) for name in (*sums, *norms)])


MOLECULE_GRAPH_CONVOLUTION_SQL = """
WITH v0 AS (
  SELECT DISTINCT graph_id, node_id, coalesce(hydrogens, 0)::DOUBLE AS h, coalesce(charge, 0)::DOUBLE AS c,
         coalesce(aromatic::INT, 0)::DOUBLE AS a FROM atoms),
e AS (
  SELECT DISTINCT b.graph_id, b.i, b.j FROM (
    SELECT graph_id, src AS i, dst AS j FROM bonds UNION ALL SELECT graph_id, dst, src FROM bonds) b
  JOIN v0 x ON b.graph_id = x.graph_id AND b.i = x.node_id JOIN v0 y ON b.graph_id = y.graph_id AND b.j = y.node_id
  WHERE b.i <> b.j),
d AS (SELECT graph_id, i, count(*) AS d FROM e GROUP BY ALL),
w AS (SELECT e.*, 1 / sqrt(p.d * q.d) AS w FROM e JOIN d p USING (graph_id, i) JOIN d q ON e.graph_id = q.graph_id AND e.j = q.i),
s1 AS (
  SELECT v.graph_id, v.node_id, v.h + coalesce(sum(n.h), 0) AS h, v.c + coalesce(sum(n.c), 0) AS c, v.a + coalesce(sum(n.a), 0) AS a
  FROM v0 v LEFT JOIN w ON v.graph_id = w.graph_id AND v.node_id = w.i LEFT JOIN v0 n ON w.graph_id = n.graph_id AND w.j = n.node_id
  GROUP BY v.graph_id, v.node_id, v.h, v.c, v.a),
s2 AS (
  SELECT v.graph_id, v.node_id, v.h + coalesce(sum(n.h), 0) AS h, v.c + coalesce(sum(n.c), 0) AS c, v.a + coalesce(sum(n.a), 0) AS a
  FROM s1 v LEFT JOIN w ON v.graph_id = w.graph_id AND v.node_id = w.i LEFT JOIN s1 n ON w.graph_id = n.graph_id AND w.j = n.node_id
  GROUP BY v.graph_id, v.node_id, v.h, v.c, v.a),
n1 AS (
  SELECT v.graph_id, v.node_id, coalesce(sum(w.w * n.h), 0) AS h, coalesce(sum(w.w * n.c), 0) AS c, coalesce(sum(w.w * n.a), 0) AS a
  FROM v0 v LEFT JOIN w ON v.graph_id = w.graph_id AND v.node_id = w.i LEFT JOIN v0 n ON w.graph_id = n.graph_id AND w.j = n.node_id
  GROUP BY v.graph_id, v.node_id),
n2 AS (
  SELECT v.graph_id, v.node_id, coalesce(sum(w.w * n.h), 0) AS h, coalesce(sum(w.w * n.c), 0) AS c, coalesce(sum(w.w * n.a), 0) AS a
  FROM v0 v LEFT JOIN w ON v.graph_id = w.graph_id AND v.node_id = w.i LEFT JOIN n1 n ON w.graph_id = n.graph_id AND w.j = n.node_id
  GROUP BY v.graph_id, v.node_id)
SELECT s2.graph_id, avg(s2.h) AS h_sum, avg(s2.c) AS c_sum, avg(s2.a) AS a_sum, avg(n2.h) AS h_norm, avg(n2.c) AS c_norm,
       avg(n2.a) AS a_norm
FROM s2 JOIN n2 USING (graph_id, node_id) GROUP BY s2.graph_id
"""


# --------------------------------------------------------------------------- a corrected base model

CORRECTION_FEATURES = ["n_atoms", "weight", "n_bonds", "n_ring_bonds", "n_rotatable"]
PENALTIES = [0.1, 1.0, 10.0]


def with_labels(spark: SparkSession, data_dir: str, features: DataFrame) -> DataFrame:
    """The molecules that have atoms, with features and ``Inhibition`` (null where it is not a number)."""
    mol = read_table(spark, data_dir, "molecules", ["ID", "Inhibition"])
    return mol.withColumn("Inhibition", F.nanvl("Inhibition", F.lit(None).cast("double"))).join(
        features.withColumnRenamed("graph_id", "ID"), "ID")


def molecule_residual_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct a base model that only counts atoms by a ridge fit of what it leaves; hashed folds choose the penalty."""
    rows = with_labels(spark, data_dir, molecule_descriptors(spark, data_dir)).withColumn(
        "base", F.least(F.lit(2.0) * F.col("n_atoms"), F.lit(100.0)))
    labelled = rows.where(F.col("Inhibition").isNotNull())
    stats = labelled.agg(*[F.avg(name).alias(f"{name}_mean") for name in CORRECTION_FEATURES],
                         *[F.stddev_pop(name).alias(f"{name}_deviation") for name in CORRECTION_FEATURES]).head().asDict()

    def scaled(df: DataFrame) -> DataFrame:
        return df.withColumns({f"z_{name}": (F.col(name) - (stats[f"{name}_mean"] or 0.0)) / (stats[f"{name}_deviation"] or 1.0)
                               for name in CORRECTION_FEATURES})

    train = scaled(labelled).select(*[f"z_{name}" for name in CORRECTION_FEATURES], (F.col("Inhibition") - F.col("base")).alias("left"),
                                    hash_bucket(F.col("ID"), "v1", 5).alias("fold"))
    alpha, intercept, weights = fit_ridge_by_folds(train, [f"z_{name}" for name in CORRECTION_FEATURES], "left", "fold", PENALTIES)
    correction = F.lit(intercept)
    for name, weight in zip(CORRECTION_FEATURES, weights):
        correction = correction + F.lit(weight) * F.col(f"z_{name}")
    return scaled(rows).withColumn("correction", correction).select(
        "ID", F.lit(alpha).alias("alpha"), "base", "correction",
        F.greatest(F.lit(0.0), F.least(F.lit(100.0), F.col("base") + F.col("correction"))).alias("Inhibition"))


# --------------------------------------------------------------------------- feature selection

def molecule_feature_selection_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, most: int = 30,
                                   threshold: float = 0.9, seed: int = 42) -> DataFrame:
    """Rank the molecules' features by their share in a forest, and select those that repeat no better one.

    Constant features are dropped. Writes the selected features of every molecule.
    """
    require_checkpoint_dir(spark)
    nodes = atoms(spark, data_dir)
    counts = count_matrix(nodes, "graph_id", "element", prefix="count_")
    features = descriptors(nodes, bonds(spark, data_dir)).fillna({"frac_sp3_c": 0.0}).join(counts, "graph_id")
    names = [*DESCRIPTOR_COLS, *[name for name in counts.columns if name != "graph_id"]]
    rows = with_labels(spark, data_dir, features).select(
        "ID", "Inhibition", *[F.col(f"`{name}`").cast("double").alias(name) for name in names]).checkpoint()
    ends = rows.agg(*[(F.min(name) < F.max(name)).alias(name) for name in names]).head()
    varied = [name for name in names if ends[name]]
    schema = "feature string, importance double, rank int, selected boolean"
    if not varied:
        return spark.createDataFrame([], schema)
    labelled = rows.where(F.col("Inhibition").isNotNull())
    shares = dict.fromkeys(varied, 0.0)
    if not labelled.isEmpty():
        shares = dict(feature_importances(fit_even_forest(labelled, varied, "Inhibition", seed=seed), varied))
    total = sum(shares.values())
    # Without labels, or with equal ones, no feature tells more than another.
    shares = {name: share / total if total else 1 / len(varied) for name, share in shares.items()}
    ranked = sorted(varied, key=lambda name: (-shares[name], name))
    selected = select_diverse(rows, ranked, most, threshold)
    rows.select("ID", *selected).write.mode("overwrite").parquet(out_dir or output_dir(spark, "molecule_feature_selection"))
    return spark.createDataFrame([(name, shares[name], rank, name in selected) for rank, name in enumerate(ranked, 1)], schema)
