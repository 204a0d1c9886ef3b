"""Click-model features from browsing histories: their length, last token, and how often their tokens went with clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.operators.relational import attach_scalars
from plinth.operators.splits import hash_bucket, hash_split
from plinth.plans.clicks import seq_tokens
from plinth.session import output_dir
from plinth.sources.tables import read_table

FOLDS = 5


def _counts_by_fold() -> list:
    """Rows and clicks, in all and in each fold."""
    clicked = F.col("clicked") == 1
    return [F.count(F.lit(1)).alias("n"), F.count_if(clicked).alias("c"),
            F.array(*[F.count_if(F.col("fold") == k) for k in range(FOLDS)]).alias("n_in"),
            F.array(*[F.count_if((F.col("fold") == k) & clicked) for k in range(FOLDS)]).alias("c_in")]


def _outside_fold(total: str, parts: str):
    """A count without the row's own fold; rows without a fold, and tokens without counts, take what there is."""
    return F.coalesce(F.col(total), F.lit(0)) - F.coalesce(F.get(parts, F.col("fold")), F.lit(0))


def token_click_rates(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per token the training rows that hold it and their clicks, by fold; and the same over all rows, as one row."""
    tokens = train.select("fold", "clicked", F.explode("distinct").alias("token"))
    return tokens.groupBy("token").agg(*_counts_by_fold()), train.agg(*_counts_by_fold())


def history_features(rows: DataFrame, tokens: DataFrame, overall: DataFrame) -> DataFrame:
    """Features of each row's history; a training row's rates come from the other folds only, so never from its own label.

    A token's rate is shrunk towards the overall share of clicks by one row's weight. Repeated rows stay repeated.
    """
    share = F.try_divide(_outside_fold("c", "c_in"), _outside_fold("n", "n_in"))
    rows = attach_scalars(rows, overall).withColumn("share", share).select(
        "ID", "fold", "share", F.coalesce(F.size("tokens"), F.lit(0)).cast("bigint").alias("n_tokens"),
        F.coalesce(F.size("distinct"), F.lit(0)).cast("bigint").alias("n_distinct"),
        F.try_element_at("tokens", F.lit(-1)).alias("last_token"), F.xxhash64("tokens").alias("history"),
        F.explode_outer("distinct").alias("token"))
    rate = (_outside_fold("c", "c_in") + F.col("share")) / (_outside_fold("n", "n_in") + 1)
    features = ["ID", "n_tokens", "n_distinct", "last_token"]
    found = (rows.join(tokens, "token", "left").groupBy(*features, "fold", "history")
             .agg(F.avg(rate).alias("click_rate"), F.count(F.lit(1)).alias("n_rates")))
    copies = F.col("n_rates") / F.greatest("n_distinct", F.lit(1))
    return found.withColumn("copy", F.explode(F.sequence(F.lit(1), copies.cast("int")))).select(*features, "click_rate")


def click_history_features_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """History features of every impression; token rates over all training rows are stored for later ones.

    In ``<out>/token_rates``, the row without a token holds the rate of tokens that are not listed.
    """
    out = out_dir or output_dir(spark, "click_history_features_job")
    rows = hash_split(read_table(spark, data_dir, "impressions", ["ID", "clicked", "seq"]), "ID")
    training = F.col("clicked").isNotNull() & (F.col("split") == "train")
    rows = rows.select("ID", "clicked", F.when(training, hash_bucket(F.col("ID"), modulus=FOLDS)).cast("int").alias("fold"),
                       seq_tokens(F.col("seq")).alias("tokens")).withColumn("distinct", F.array_distinct("tokens"))
    tokens, overall = token_click_rates(rows.where(F.col("fold").isNotNull()))
    # The features and the stored rates both need the counts.
    tokens.write.mode("overwrite").parquet(f"{out}/token_counts")
    overall.write.mode("overwrite").parquet(f"{out}/overall_counts")
    tokens, overall = spark.read.parquet(f"{out}/token_counts"), spark.read.parquet(f"{out}/overall_counts")
    share = overall.select(F.try_divide("c", "n").alias("share"))
    rates = attach_scalars(tokens, share).select("token", ((F.col("c") + F.col("share")) / (F.col("n") + 1)).alias("rate"))
    rates.unionByName(share.select(F.lit(None).cast("string").alias("token"), F.col("share").alias("rate"))).write.mode(
        "overwrite").parquet(f"{out}/token_rates")
    return history_features(rows, tokens, overall)


CLICK_HISTORY_FEATURES_SQL = r"""
WITH i AS (
  SELECT ID, clicked, seq, (('0x' || substr(sha256('v1:' || ID), 1, 8))::UBIGINT % 1000)::INT AS h FROM impressions),
s AS (SELECT ID, clicked, seq, CASE WHEN clicked IS NOT NULL AND h < 800 THEN h % 5 END AS fold FROM i),
u AS (SELECT ID, fold, clicked, unnest(string_split(seq, ',')) AS piece, generate_subscripts(string_split(seq, ','), 1) AS place FROM s),
t AS (SELECT *, regexp_replace(piece, '^\s+|\s+$', '', 'g') AS token FROM u WHERE regexp_replace(piece, '^\s+|\s+$', '', 'g') <> ''),
n AS (SELECT ID, count(*) AS n_tokens, count(DISTINCT token) AS n_distinct, arg_max(token, place) AS last_token FROM t GROUP BY ID),
d AS (SELECT DISTINCT ID, fold, clicked, token FROM t),
m AS (SELECT token, fold, count(*) AS m, count(*) FILTER (WHERE clicked = 1) AS c FROM d WHERE fold IS NOT NULL GROUP BY ALL),
r AS (
  SELECT o.fold, avg((s.clicked = 1)::INT) AS r FROM (SELECT DISTINCT fold FROM s) o
  JOIN s ON s.fold IS NOT NULL AND s.fold IS DISTINCT FROM o.fold GROUP BY o.fold),
q AS (
  SELECT d.ID, d.fold, d.token, coalesce(sum(m.m), 0) AS m, coalesce(sum(m.c), 0) AS c
  FROM d LEFT JOIN m ON d.token = m.token AND m.fold IS DISTINCT FROM d.fold GROUP BY ALL),
a AS (SELECT q.ID, avg((q.c + r.r) / (q.m + 1)) AS click_rate FROM q JOIN r ON q.fold IS NOT DISTINCT FROM r.fold GROUP BY q.ID)
SELECT s.ID, coalesce(n_tokens, 0)::BIGINT AS n_tokens, coalesce(n_distinct, 0)::BIGINT AS n_distinct, last_token,
       coalesce(click_rate, r.r) AS click_rate
FROM s LEFT JOIN n ON s.ID = n.ID LEFT JOIN a ON s.ID = a.ID LEFT JOIN r ON s.fold IS NOT DISTINCT FROM r.fold
"""
