"""Persona-response jobs: record validation, weighted purchase scores and resumable fetching.

Each product carries an array of persona records. Validation and scoring use array
higher-order functions per row (``exists``, ``filter``, ``aggregate``), so no product's
personas are exploded or shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions.hashing import stable_seed
from plinth.operators.relational import attach_scalars
from plinth.session import output_dir
from plinth.sources.tables import read_table

SEED = 73
MIN_PERSONAS, MAX_PERSONAS = 4, 8


def _bad_unit(x: Column) -> Column:
    return x.isNull() | F.isnan(x) | (x < 0) | (x > 1)


def validation_reason(personas: Column) -> Column:
    """First failing rule: 'missing', 'count', 'empty_field', 'range'; null when valid."""
    n = F.size(personas)
    empty = F.exists(personas, lambda p: p["persona_id"].isNull() | (p["persona_id"] == "")
                     | p["purchase_channels"].isNull() | (F.size(p["purchase_channels"]) == 0))
    bad = F.exists(personas, lambda p: _bad_unit(p["population_weight"]) | _bad_unit(p["purchase_prob"]))
    return (F.when(personas.isNull(), "missing").when((n < MIN_PERSONAS) | (n > MAX_PERSONAS), "count")
            .when(empty, "empty_field").when(bad, "range"))


def persona_validate_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Why each product's persona records fail the response rules (null reason = usable)."""
    p = read_table(spark, data_dir, "personas")
    out = p.select("product_id", validation_reason(F.col("personas")).alias("reason"))
    out.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
        out_dir or output_dir(spark, "persona_validate_records"))
    return out


PERSONA_VALIDATE_RECORDS_SQL = """
SELECT product_id,
  CASE WHEN personas IS NULL THEN 'missing'
       WHEN len(personas) < 4 OR len(personas) > 8 THEN 'count'
       WHEN len(list_filter(personas, lambda p: p.persona_id IS NULL OR p.persona_id = '' OR p.purchase_channels IS NULL
                                         OR len(p.purchase_channels) = 0)) > 0 THEN 'empty_field'
       WHEN len(list_filter(personas, lambda p: p.population_weight IS NULL OR isnan(p.population_weight)
                                         OR p.population_weight < 0 OR p.population_weight > 1
                                         OR p.purchase_prob IS NULL OR isnan(p.purchase_prob)
                                         OR p.purchase_prob < 0 OR p.purchase_prob > 1)) > 0 THEN 'range'
  END AS reason
FROM personas
"""


def weighted_probability(personas: Column) -> tuple[Column, Column]:
    """Weighted mean purchase probability over personas with a finite probability in [0, 1].

    A null or NaN weight counts 1 and a negative one 0; if the kept weights sum to 0 all kept
    personas weigh equally. Returns (score, number kept); the score is 0 when none is kept.
    """
    kept = F.filter(personas, lambda p: p["purchase_prob"].isNotNull() & ~F.isnan(p["purchase_prob"])
                    & (p["purchase_prob"] >= 0) & (p["purchase_prob"] <= 1))
    kept = F.coalesce(kept, F.array())

    def weight(p):
        w = p["population_weight"]
        return F.when(w.isNull() | F.isnan(w), F.lit(1.0)).when(w < 0, F.lit(0.0)).otherwise(w)

    wsum = F.aggregate(kept, F.lit(0.0), lambda acc, p: acc + weight(p))
    wp = F.aggregate(kept, F.lit(0.0), lambda acc, p: acc + weight(p) * p["purchase_prob"])
    psum = F.aggregate(kept, F.lit(0.0), lambda acc, p: acc + p["purchase_prob"])
    n = F.size(kept)
    score = F.when(n == 0, F.lit(0.0)).when(wsum > 0, wp / wsum).otherwise(psum / n)
    return score, n


def persona_purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted purchase score per product; products without personas get the mean of scored products."""
    p = read_table(spark, data_dir, "personas")
    score, n = weighted_probability(F.col("personas"))
    s = p.select("product_id", F.coalesce(F.size("personas"), F.lit(0)).alias("_np"), score.alias("_s"),
                 n.alias("_nk"))
    mean = s.where(F.col("_nk") > 0).agg(F.coalesce(F.avg("_s"), F.lit(0.0)).alias("_fill"))
    j = attach_scalars(s, mean)
    raw = F.when(F.col("_np") <= 0, F.col("_fill")).otherwise(F.col("_s"))
    return j.select("product_id", F.least(F.greatest(raw, F.lit(0.0)), F.lit(1.0)).alias("score"))


PERSONA_PURCHASE_SCORES_SQL = """
WITH k AS (
  SELECT product_id, coalesce(len(personas), 0) AS np,
         list_filter(coalesce(personas, []), lambda p: p.purchase_prob IS NOT NULL AND NOT isnan(p.purchase_prob)
                                             AND p.purchase_prob >= 0 AND p.purchase_prob <= 1) AS kept
  FROM personas),
w AS (
  SELECT product_id, np, len(kept) AS nk,
         list_sum(list_transform(kept, lambda p: CASE WHEN p.population_weight IS NULL OR isnan(p.population_weight) THEN 1.0
                  WHEN p.population_weight < 0 THEN 0.0 ELSE p.population_weight END)) AS ws,
         list_sum(list_transform(kept, lambda p: CASE WHEN p.population_weight IS NULL OR isnan(p.population_weight) THEN 1.0
                  WHEN p.population_weight < 0 THEN 0.0 ELSE p.population_weight END * p.purchase_prob)) AS wp,
         list_sum(list_transform(kept, lambda p: p.purchase_prob)) AS ps
  FROM k),
s AS (SELECT *, CASE WHEN nk = 0 THEN 0.0 WHEN ws > 0 THEN wp / ws ELSE ps / nk END AS sc FROM w),
f AS (SELECT coalesce(avg(sc), 0.0) AS fill FROM s WHERE nk > 0)
SELECT product_id, least(greatest(CASE WHEN np <= 0 THEN fill ELSE sc END, 0.0), 1.0) AS score FROM s, f
"""


def pending_products(personas: DataFrame, done: DataFrame | None = None) -> DataFrame:
    """Products whose records are not usable and not yet stored as usable, with a stable per-product seed."""
    bad = personas.select("product_id", validation_reason(F.col("personas")).alias("_r")).where(F.col("_r").isNotNull())
    if done is not None:
        bad = bad.join(done.select("product_id"), "product_id", "left_anti")
    return bad.select("product_id", stable_seed(F.col("product_id"), SEED).alias("seed"))


def persona_pending_products(spark: SparkSession, data_dir: str, done_path: str | None = None) -> DataFrame:
    """Products still lacking a usable stored response, so a stopped fetch resumes where it left off.

    ``done_path`` names the Parquet store of products already fetched and validated.
    """
    p = read_table(spark, data_dir, "personas")
    done = None
    if done_path:
        try:
            done = spark.read.parquet(done_path)
        except Exception:
            done = None
    return pending_products(p, done)


PERSONA_PENDING_PRODUCTS_SQL = f"""
WITH v AS ({PERSONA_VALIDATE_RECORDS_SQL})
SELECT product_id, ('0x' || substr(sha256('73:' || product_id), 1, 8))::UBIGINT::BIGINT AS seed
FROM v WHERE reason IS NOT NULL
"""
