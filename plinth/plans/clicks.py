"""Click-prediction jobs over the ``impressions`` ad log.

Impressions with a null ``clicked`` are the unlabelled scoring rows. Statistics are always
fitted on labelled (or training) rows and applied to every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.operators.cleaning import (OTHER, CleaningState, Rule, apply_cleaning, apply_rare_to_other,
                                       apply_typed_rules, cast_by_type, fit_cleaning, fit_log_rules,
                                       frequent_levels, log_rule_expr, quantile_bounds, rules_from_profile,
                                       winsorize)
from plinth.operators.encoding import fit_vocabulary
from plinth.operators.metrics import click_metrics
from plinth.operators.rows import materialize, row_index
from plinth.operators.splits import hash_split
from plinth.operators.stats import approx_quantiles, exact_quantiles, missing_report, moments
from plinth.session import output_dir
from plinth.sources.files import file_row_counts, path_exists, write_bounded_parquet, write_csv
from plinth.sources.tables import read_table, table_path

FEATS = [f"feat_{i}" for i in range(1, 13)]
CATEGORIES = ["gender", "age_group", "inventory_id", "day_of_week"]
WINSOR_COLS = ["feat_1", "feat_2", "feat_3", "feat_4", "feat_11"]


def impressions(spark: SparkSession, data_dir: str, cols: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "impressions", cols)


def labelled(df: DataFrame) -> DataFrame:
    return df.where(F.col("clicked").isNotNull())


# --------------------------------------------------------------------------- profiling

def impressions_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, empty-string and single-space counts for every impressions column."""
    return missing_report(impressions(spark, data_dir))


def _missing_sql(cols_types: list[tuple[str, bool]]) -> str:
    parts = []
    for c, is_str in cols_types:
        e = f"count(*) FILTER (WHERE \"{c}\" = '')" if is_str else "0"
        s = f"count(*) FILTER (WHERE \"{c}\" = ' ')" if is_str else "0"
        parts.append(f"SELECT '{c}' AS column_name, count(*) - count(\"{c}\") AS nulls, "
                     f"CAST({e} AS BIGINT) AS empties, CAST({s} AS BIGINT) AS spaces FROM impressions")
    return "\nUNION ALL\n".join(parts)


IMPRESSIONS_MISSING_REPORT_SQL = _missing_sql(
    [("ID", True), ("clicked", False), ("gender", True), ("age_group", True), ("inventory_id", True),
     ("day_of_week", True), ("hour", True), ("seq", True)] + [(f, False) for f in FEATS] + [("is_new_user", False)])


def impressions_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative counts and the positive-class weight per slot and overall ('__ALL__').

    One rollup aggregate: the total row comes from the same partial aggregation as the slots.
    """
    df = labelled(impressions(spark, data_dir, ["inventory_id", "clicked"]))
    agg = df.rollup("inventory_id").agg(
        F.count_if(F.col("clicked") == 1).alias("pos"), F.count_if(F.col("clicked") == 0).alias("neg"),
        F.grouping_id().alias("_g"))
    return agg.select(F.when(F.col("_g") == 1, F.lit("__ALL__")).otherwise(F.col("inventory_id")).alias("inventory_id"),
                      "pos", "neg",
                      F.greatest(F.lit(1.0), F.col("neg") / F.greatest(F.col("pos"), F.lit(1)).cast("double")).alias("weight"))


IMPRESSIONS_CLASS_BALANCE_SQL = """
WITH l AS (SELECT inventory_id, clicked FROM impressions WHERE clicked IS NOT NULL),
g AS (
  SELECT inventory_id, count(*) FILTER (WHERE clicked = 1) AS pos, count(*) FILTER (WHERE clicked = 0) AS neg
  FROM l GROUP BY inventory_id
  UNION ALL
  SELECT '__ALL__', count(*) FILTER (WHERE clicked = 1), count(*) FILTER (WHERE clicked = 0) FROM l)
SELECT inventory_id, pos, neg, greatest(1.0, neg / greatest(pos, 1)::DOUBLE) AS weight FROM g
"""


# --------------------------------------------------------------------------- cleaning steps

def impressions_cast_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed null fills and narrowing for model input."""
    df = impressions(spark, data_dir, ["ID", *FEATS, "day_of_week", "hour", "is_new_user"])
    return cast_by_type(df, FEATS, ["day_of_week", "hour"], ["is_new_user"], keep=["ID"])


IMPRESSIONS_CAST_BY_TYPE_SQL = "SELECT ID, " + ", ".join(
    f"CAST(coalesce({f}, 0) AS FLOAT) AS {f}" for f in FEATS) + """,
       coalesce(try_cast(day_of_week AS INTEGER), -1) AS day_of_week, coalesce(try_cast(hour AS INTEGER), -1) AS hour,
       CAST(coalesce(is_new_user, false) AS TINYINT) AS is_new_user
FROM impressions
"""


def impressions_rare_to_other(spark: SparkSession, data_dir: str, threshold: int = 1000) -> DataFrame:
    """Inventory slots seen fewer than ``threshold`` times in labelled rows become '__OTHER__'."""
    df = impressions(spark, data_dir, ["ID", "inventory_id", "clicked"])
    freq = frequent_levels(labelled(df), "inventory_id", threshold)
    return apply_rare_to_other(df.select("ID", "inventory_id"), "inventory_id", freq, OTHER)


IMPRESSIONS_RARE_TO_OTHER_SQL = """
WITH f AS (SELECT inventory_id FROM impressions WHERE clicked IS NOT NULL GROUP BY inventory_id HAVING count(*) >= 1000)
SELECT i.ID, CASE WHEN f.inventory_id IS NOT NULL OR (i.inventory_id IS NULL AND EXISTS
         (SELECT 1 FROM f WHERE f.inventory_id IS NULL)) THEN i.inventory_id ELSE '__OTHER__' END AS inventory_id
FROM impressions i LEFT JOIN f ON i.inventory_id = f.inventory_id
"""


def impressions_winsorize(spark: SparkSession, data_dir: str, approximate: bool = False) -> DataFrame:
    """Clip heavy-tailed features to their labelled-row 1st and 99th percentiles."""
    df = impressions(spark, data_dir, ["ID", "clicked", *WINSOR_COLS])
    bounds = quantile_bounds(labelled(df), WINSOR_COLS, 0.01, 0.99, approximate=approximate)
    return winsorize(df, bounds).select("ID", *WINSOR_COLS)


def impressions_winsorize_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``impressions_winsorize`` with approximate bounds (rank error about n/10000) for very large inputs."""
    return impressions_winsorize(spark, data_dir, approximate=True)


IMPRESSIONS_WINSORIZE_SQL = """
WITH q AS (
  SELECT """ + ", ".join(
    f"quantile_cont({c}, 0.01) AS lo_{c}, quantile_cont({c}, 0.99) AS hi_{c}" for c in WINSOR_COLS) + """
  FROM impressions WHERE clicked IS NOT NULL)
SELECT ID, """ + ", ".join(
    f"CASE WHEN {c} < lo_{c} THEN lo_{c} WHEN {c} > hi_{c} THEN hi_{c} ELSE {c}::DOUBLE END AS {c}"
    for c in WINSOR_COLS) + "\nFROM impressions, q\n"


def impressions_log_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature, a log transform chosen from its labelled-row profile, applied to every row (long form)."""
    df = impressions(spark, data_dir, ["ID", "clicked", *FEATS])
    rules = fit_log_rules(labelled(df), FEATS)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(rules[c][0]).alias("rule"),
                               log_rule_expr(F.col(c).cast("double"), *rules[c]).alias("value")) for c in FEATS])
    return df.select("ID", F.explode(pairs).alias("kv")).select("ID", "kv.column_name", "kv.rule", "kv.value")


def _log_rules_sql() -> str:
    stats = "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, min({c})::DOUBLE AS mn, max({c})::DOUBLE AS mx, quantile_cont({c}, 0.01) AS p01, "
        f"quantile_cont({c}, 0.99) AS p99 FROM impressions WHERE clicked IS NOT NULL" for c in FEATS)
    vals = "\nUNION ALL\n".join(f"SELECT ID, '{c}' AS column_name, {c}::DOUBLE AS x FROM impressions" for c in FEATS)
    return f"""
WITH s AS ({stats}),
r AS (
  SELECT column_name, mn,
         CASE WHEN mn IS NULL OR mn >= 0 THEN 'log1p' WHEN mx <= 0 THEN 'slog1p'
              WHEN abs(p01) <= 0.01 * abs(p99) OR abs(p01) <= 1e-6 THEN 'log1p_shift' ELSE 'slog1p' END AS rule
  FROM s),
v AS ({vals})
SELECT v.ID, v.column_name, r.rule,
       CASE r.rule
         WHEN 'log1p' THEN CASE WHEN 1 + x > 0 THEN ln(1 + x) END
         WHEN 'slog1p' THEN sign(x) * ln(1 + abs(x))
         ELSE ln(1 + CASE WHEN x - r.mn + 1e-9 < 0 THEN 0 ELSE x - r.mn + 1e-9 END) END AS value
FROM v JOIN r USING (column_name)
"""


IMPRESSIONS_LOG_RULES_SQL = _log_rules_sql()


# Default ordered cleaning rules for the click features: winsorise and log the heavy tails,
# turn the -1 count sentinel into missing, fill from training statistics, fold rare slots.
DEFAULT_CLICK_RULES = [
    *[Rule(c, "winsorize", "0.01", 0.99) for c in ["feat_1", "feat_2", "feat_3", "feat_4", "feat_11", "feat_12"]],
    *[Rule(c, "log1p") for c in ["feat_1", "feat_2", "feat_3", "feat_4"]],
    *[Rule(c, "drop_if_negative") for c in ["feat_8", "feat_9"]],
    *[Rule(c, "fillna_median") for c in ["feat_1", "feat_2", "feat_3", "feat_4", "feat_8", "feat_9", "feat_10",
                                         "feat_11"]],
    *[Rule(c, "fillna_mean") for c in ["feat_5", "feat_6", "feat_7"]],
    *[Rule(c, "fillna_const", "__MISSING__") for c in ["gender", "age_group", "inventory_id", "day_of_week"]],
    Rule("inventory_id", "rare_to_other", threshold=20),
]


# The click rules and every other action: a dropped constant, renamed and recoded levels, narrower types, a
# signed and a shifted log, and clipping to given and to stored bounds.
ALL_ACTION_RULES = [
    Rule("feat_10", "drop"),
    Rule("hour", "replace_value", params={"from": "7", "to": "07"}),
    Rule("hour", "fillna_mode"),
    Rule("gender", "map_json", params={"1": "M", "2": "F"}),
    Rule("day_of_week", "astype_category"),
    Rule("feat_12", "winsorize_stats"),
    Rule("feat_5", "clip", "-1000", 1000.0),
    *[rule for rule in DEFAULT_CLICK_RULES if rule.column not in ("feat_10", "feat_12")],
    Rule("feat_6", "slog1p"),
    Rule("feat_7", "log1p_shift"),
    Rule("feat_9", "astype_int16_safe"),
    Rule("feat_11", "astype_float32"),
]


def _train_rows(df: DataFrame) -> DataFrame:
    """Labelled rows on the train side of the hashed split."""
    return hash_split(labelled(df), "ID").where(F.col("split") == "train").drop("bucket", "split")


def impressions_cleaning_rules(spark: SparkSession, data_dir: str, rules: list[Rule] | None = None) -> DataFrame:
    """Apply an ordered per-column rule table, with statistics fitted on training rows, to every row."""
    df = impressions(spark, data_dir)
    train = _train_rows(df)
    stored = {r["column_name"]: {"p01": r["p01"], "p99": r["p99"]}
              for r in approx_quantiles(train, ["feat_12"], [0.01, 0.99]).collect()}
    return apply_cleaning(df, fit_cleaning(train, rules or ALL_ACTION_RULES, stored))


# Advice per column: whether to drop it, its bounds, and how to fill its gaps.
PROFILE_ADVICE = """
feat_1|no||50|mean
feat_2|0|1|100|Median
feat_3||2||min
feat_5||-10|10|const:2.5
feat_6||-15||max
feat_7||||none
feat_9||0||zero
feat_10|Yes|0|1|mean
feat_11|false||200|other
"""
ADVICE_FIELDS = ["column", "drop_recommended", "clip_lower", "clip_upper", "impute_strategy"]


def _finite_features(df: DataFrame, *keep: str) -> DataFrame:
    """The numeric features as doubles, NaN as null."""
    return df.select(*keep, *[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in FEATS])


def impressions_profile_cleaning(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                 advice: str = PROFILE_ADVICE) -> DataFrame:
    """Turn advice from a column profile into ordered rules, store them, and clean every impression by them.

    Gaps are filled after clipping with statistics of the labelled values as they were before it.
    """
    df = _finite_features(impressions(spark, data_dir, ["ID", "clicked", *FEATS]), "ID", "clicked")
    train = labelled(df)
    medians = {r["column_name"]: r["p50"] for r in exact_quantiles(train, FEATS, [0.5]).collect()}
    stats = {r["column_name"]: {"min": r["min"], "max": r["max"], "mean": r["mean"], "median": medians[r["column_name"]]}
             for r in moments(train, FEATS).collect()}
    profile = [dict(zip(ADVICE_FIELDS, line.split("|"))) for line in advice.split()]
    rules = rules_from_profile([row | stats[row["column"]] for row in profile])
    table = [(i, r.column, r.action, *[None if v is None else str(v) for v in (r.value, r.value2)]) for i, r in enumerate(rules)]
    spark.createDataFrame(table, "step int, column string, action string, value string, value2 string").coalesce(1).write.mode(
        "overwrite").parquet(f"{out_dir or output_dir(spark, 'impressions_profile_cleaning')}/rules")
    return apply_cleaning(df.drop("clicked"), fit_cleaning(train, rules, stats))


STATE_FLAGS, STATE_LEVELS = ["is_new_user"], ["gender", "age_group", "inventory_id", "day_of_week", "hour"]


def click_cleaning_state_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the unlabelled impressions by typed rules fitted on the labelled ones.

    The bounds and vocabularies are stored and read back. With an ``out_dir`` that holds them already,
    nothing is fitted, so labels that came since change nothing.
    """
    state = f"{out_dir or output_dir(spark, 'click_cleaning_state_job')}/state"
    df = _finite_features(impressions(spark, data_dir), "ID", "clicked", *STATE_FLAGS, *STATE_LEVELS)
    if not path_exists(spark, f"{state}/rules"):
        train = labelled(df)
        for level in STATE_LEVELS:
            fit_vocabulary(train, level).write.mode("overwrite").parquet(f"{state}/{level}")
        bounds = exact_quantiles(train, FEATS, [0.01, 0.99]).select(
            F.col("column_name").alias("column"), F.lit("numeric").alias("src_type"),
            F.col("p01").alias("clip_low"), F.col("p99").alias("clip_high"))
        others = spark.createDataFrame([(c, "bool") for c in STATE_FLAGS] + [(c, "string") for c in STATE_LEVELS],
                                       "column string, src_type string")
        # Written last: it marks a complete state.
        bounds.unionByName(others, allowMissingColumns=True).write.parquet(f"{state}/rules")
    rules = [row.asDict() for row in spark.read.parquet(f"{state}/rules").collect()]
    levels = {level: spark.read.parquet(f"{state}/{level}") for level in STATE_LEVELS}
    cleaned = apply_typed_rules(df.where("clicked IS NULL").drop("clicked"), rules, levels)
    return cleaned.select("ID", *FEATS, *[F.col(c).cast("int").alias(c) for c in [*STATE_FLAGS, *STATE_LEVELS]])


# --------------------------------------------------------------------------- splits and tokens

def impression_hash_split(spark: SparkSession, data_dir: str, ratio: float = 0.8, salt: str = "v1") -> DataFrame:
    """Deterministic train/validation side of every impression from a salted SHA-256 of its id."""
    return hash_split(impressions(spark, data_dir, ["ID"]), "ID", ratio, salt).select("ID", "bucket", "split")


IMPRESSION_HASH_SPLIT_SQL = """
WITH h AS (SELECT ID, (('0x' || substr(sha256('v1:' || ID), 1, 8))::UBIGINT % 1000)::BIGINT AS bucket FROM impressions)
SELECT ID, bucket, CASE WHEN bucket < 800 THEN 'train' ELSE 'valid' END AS split FROM h
"""


def seq_tokens(seq):
    """Comma-separated tokens, white space trimmed, empty pieces dropped."""
    parts = F.transform(F.split(seq, ","), lambda t: F.regexp_replace(t, r"^\s+|\s+$", ""))
    return F.filter(parts, lambda t: t != "")


def impression_seq_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and containing-row counts of every browsing-sequence token.

    Each row gives its tokens, counted as occurrences, and its distinct tokens, counted as rows. Both
    are summed per token before the only shuffle.
    """
    tokens = seq_tokens(F.col("seq"))
    counted = F.concat(
        F.transform(tokens, lambda t: F.struct(t.alias("token"), F.lit(1).alias("n"), F.lit(0).alias("n_rows"))),
        F.transform(F.array_distinct(tokens), lambda t: F.struct(t.alias("token"), F.lit(0).alias("n"), F.lit(1).alias("n_rows"))))
    rows = impressions(spark, data_dir, ["seq"]).select(F.explode(counted).alias("one")).select("one.*")
    return rows.groupBy("token").agg(F.sum("n").alias("n"), F.sum("n_rows").alias("n_rows"))


IMPRESSION_SEQ_TOKEN_COUNTS_SQL = """
WITH t AS (
  SELECT ID, regexp_replace(unnest(string_split(seq, ',')), '^\\s+|\\s+$', '', 'g') AS token FROM impressions)
SELECT token, count(*) AS n, count(DISTINCT ID) AS n_rows FROM t WHERE token <> '' GROUP BY token
"""


def impressions_distinct_inventory_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct tokens (HyperLogLog++, relative error ``rsd``) and exact rows per slot."""
    df = impressions(spark, data_dir, ["inventory_id", "seq"])
    toks = (df.select("inventory_id", F.explode(seq_tokens(F.col("seq"))).alias("token"))
            .groupBy("inventory_id").agg(F.approx_count_distinct("token", rsd).alias("n_tokens")))
    rows = df.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return rows.join(toks, "inventory_id", "left").select(
        "inventory_id", F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"), "n_rows")


# --------------------------------------------------------------------------- metrics and writers

def profile_extremes(df: DataFrame, cols: list[str]) -> DataFrame:
    """Min, max and mean of the non-null values of each column, one row per column."""
    from plinth.operators.stats import to_long
    long = to_long(df, cols).where(F.col("value").isNotNull())
    return long.groupBy("column_name").agg(F.min("value").alias("min"), F.max("value").alias("max"),
                                           F.avg("value").alias("mean"))


def write_submission(scored: DataFrame, id_col: str, prob_col: str, path: str) -> DataFrame:
    """Number scored rows 0.. in id order (a distributed row index) and write a headered CSV."""
    out = row_index(scored.select(id_col, prob_col), [F.col(id_col)], name="row_id").select("row_id", id_col, prob_col)
    # The index leaves the rows in order, across files and within each.
    write_csv(out, path)
    return out


def merge_profiles(first: DataFrame, second: DataFrame, stats: list[str]) -> DataFrame:
    """Per column and statistic, the second table's value when finite, else the first's."""
    a = first.select("column_name", *[F.col(s).alias(f"_a_{s}") for s in stats])
    b = second.select("column_name", *[F.col(s).alias(f"_b_{s}") for s in stats])
    j = a.join(b, "column_name", "full_outer")

    def finite(c):
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))

    return j.select("column_name", *[F.when(finite(F.col(f"_b_{s}")), F.col(f"_b_{s}"))
                    .otherwise(F.col(f"_a_{s}")).alias(s) for s in stats])


def impressions_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each impression's model input as one numeric array: features, the new-user flag, category codes."""
    from plinth.operators.encoding import apply_vocabulary, fit_vocabulary
    df = impressions(spark, data_dir, ["ID", "clicked", *FEATS, "is_new_user", *CATEGORIES])
    fit = labelled(df)
    out = df
    for c in CATEGORIES:
        out = apply_vocabulary(out, c, fit_vocabulary(fit, c), f"{c}_code")
    parts = ([F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in FEATS]
             + [F.coalesce(F.col("is_new_user"), F.lit(False)).cast("double")]
             + [F.col(f"{c}_code").cast("double") for c in CATEGORIES])
    return out.select("ID", F.array(*parts).alias("features"))


IMPRESSIONS_FEATURE_VECTORS_SQL = """
WITH """ + ",\n".join(
    f"v_{c} AS (SELECT {c} AS lv, (row_number() OVER (ORDER BY {c}) - 1) AS code "
    f"FROM (SELECT DISTINCT {c} FROM impressions WHERE clicked IS NOT NULL AND {c} IS NOT NULL))"
    for c in CATEGORIES) + """
SELECT i.ID, [""" + ", ".join(f"coalesce({f}, 0)::DOUBLE" for f in FEATS) + """,
              coalesce(is_new_user, false)::INT::DOUBLE, """ + ", ".join(
    f"coalesce(v_{c}.code, -1)::DOUBLE" for c in CATEGORIES) + """] AS features
FROM impressions i """ + " ".join(f"LEFT JOIN v_{c} ON i.{c} = v_{c}.lv" for c in CATEGORIES) + "\n"


def impressions_rechunk(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        max_rows_per_file: int = 200_000) -> DataFrame:
    """Rewrite impressions as snappy Parquet parts of at most ``max_rows_per_file`` rows; report counts."""
    src = spark.read.parquet(table_path(data_dir, "impressions"))
    path = write_bounded_parquet(src, out_dir or output_dir(spark, "impressions_rechunk"), max_rows_per_file)
    per_file = file_row_counts(spark, path)
    written = per_file.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows_written"),
                           F.count(F.lit(1)).alias("files"),
                           F.coalesce(F.max("rows"), F.lit(0)).cast("bigint").alias("max_rows_per_file"))
    read = src.agg(F.count(F.lit(1)).alias("rows_read"))
    return read.crossJoin(written).select("rows_read", "rows_written", "files", "max_rows_per_file")


# --------------------------------------------------------------------------- model jobs

MODEL_INPUTS = [*FEATS, "is_new_user", "gender", "age_group", "inventory_id", "day_of_week", "hour"]
DESIGN_FEATURES = [*FEATS, "is_new_user", *[f"{c}_code" for c in CATEGORIES], "hour_num"]


class ClickDesign:
    """Fitted preparation of impressions for the click model: cleaning state plus category codes."""

    def __init__(self, fit: DataFrame, rules=None):
        self.state = fit_cleaning(fit, rules or DEFAULT_CLICK_RULES)
        cleaned = apply_cleaning(fit, self.state)
        self.vocabs = {c: fit_vocabulary(cleaned, c) for c in CATEGORIES}
        self.features = DESIGN_FEATURES

    def transform(self, df: DataFrame) -> DataFrame:
        from plinth.operators.encoding import apply_vocabulary
        out = apply_cleaning(df, self.state)
        for c in CATEGORIES:
            out = apply_vocabulary(out, c, self.vocabs[c], f"{c}_code")
        return out.withColumns({
            "is_new_user": F.coalesce(F.col("is_new_user"), F.lit(False)).cast("double"),
            "hour_num": F.coalesce(F.col("hour").try_cast("int"), F.lit(-1)).cast("double"),
            **{f: F.col(f).cast("double") for f in FEATS},
        })

    def save(self, path: str) -> None:
        self.state.save(next(iter(self.vocabs.values())).sparkSession, f"{path}/cleaning")
        for c, v in self.vocabs.items():
            v.write.mode("overwrite").parquet(f"{path}/vocab/{c}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClickDesign:
        """A stored preparation; nothing is fitted again."""
        design = cls.__new__(cls)
        design.state = CleaningState.load(spark, f"{path}/cleaning")
        design.vocabs = {c: spark.read.parquet(f"{path}/vocab/{c}") for c in CATEGORIES}
        design.features = DESIGN_FEATURES
        return design


def positive_weight(train: DataFrame, label: str = "clicked") -> float:
    """``max(1, negatives / max(1, positives))`` from one aggregate."""
    r = train.agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")).first()
    return max(1.0, r["neg"] / max(1, r["pos"]))


def click_model_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42,
                    max_iter: int = 40, max_depth: int = 5) -> DataFrame:
    """Clean, split, fit a weighted boosted classifier, evaluate, and score the unlabelled impressions.

    Cleaning statistics and category codes are fitted on the training side of the hashed split
    only. Writes the scored CSV, the model, the cleaning state and one run-metrics row.
    Returns ``(ID, clicked)`` with ``clicked`` a probability; rows that cannot be scored get 0.5.
    """
    from plinth.operators.models import fit_gbt_classifier, positive_probability
    from plinth.sources.files import append_run_metrics
    out = out_dir or output_dir(spark, "click_model_job")
    df = impressions(spark, data_dir, ["ID", "clicked", *MODEL_INPUTS])
    lab = hash_split(labelled(df), "ID", 0.8)
    train = lab.where(F.col("split") == "train").drop("bucket", "split")
    valid = lab.where(F.col("split") == "valid").drop("bucket", "split")
    design = ClickDesign(train)
    w = positive_weight(train)
    train_x = design.transform(train).withColumns({
        "label": F.col("clicked").cast("double"),
        "weight": F.when(F.col("clicked") == 1, F.lit(w)).otherwise(F.lit(1.0))})
    # The fit reads its rows several times; they are cleaned once.
    stored = materialize(train_x.select("label", "weight", *design.features))
    model = fit_gbt_classifier(stored, design.features, "label", "weight", max_depth=max_depth, max_iter=max_iter, seed=seed)
    valid_p = positive_probability(model, design.transform(valid)).select(
        F.col("clicked").cast("int").alias("y"), F.col("prob").alias("p"))
    m = click_metrics(valid_p).first().asDict()
    rate = train.agg(F.avg(F.col("clicked").cast("double")).alias("r")).first()["r"]
    base = click_metrics(valid_p.select("y", F.lit(rate).alias("p"))).first().asDict()
    unl = df.where(F.col("clicked").isNull())
    scored = positive_probability(model, design.transform(unl))
    ok = F.col("prob").isNotNull() & ~F.isnan("prob") & (F.col("prob") >= 0) & (F.col("prob") <= 1)
    scored.select("ID", F.when(ok, F.col("prob")).otherwise(F.lit(0.5)).alias("clicked"),
                  (~ok).alias("flagged")).write.mode("overwrite").parquet(f"{out}/scored")
    result = spark.read.parquet(f"{out}/scored")
    write_csv(result.select("ID", "clicked"), f"{out}/predictions")
    n_flagged = result.where("flagged").count()
    model.write().overwrite().save(f"{out}/model")
    design.save(f"{out}/state")
    append_run_metrics(spark, f"{out}/runs", "click_model_job", seed,
                       {"max_iter": max_iter, "max_depth": max_depth, "positive_weight": w},
                       {**{f"valid_{k}": v for k, v in m.items()}, **{f"baseline_{k}": v for k, v in base.items()},
                        "unscored_rows": n_flagged})
    return result.select("ID", "clicked")


def click_feature_importance(spark: SparkSession, data_dir: str, seed: int = 42, max_iter: int = 30) -> DataFrame:
    """Impression features ranked by their importance in a boosted click classifier (sums to 1)."""
    from plinth.operators.models import feature_importances, fit_gbt_classifier
    df = labelled(impressions(spark, data_dir, ["ID", "clicked", *MODEL_INPUTS]))
    design = ClickDesign(df)
    w = positive_weight(df)
    x = design.transform(df).withColumns({
        "label": F.col("clicked").cast("double"),
        "weight": F.when(F.col("clicked") == 1, F.lit(w)).otherwise(F.lit(1.0))})
    model = fit_gbt_classifier(x, design.features, "label", "weight", max_iter=max_iter, seed=seed)
    names = {f"{c}_code": c for c in CATEGORIES} | {"hour_num": "hour"}
    imp = [(names.get(f, f), v) for f, v in feature_importances(model, design.features)]
    total = sum(v for _, v in imp) or 1.0
    ranked = sorted(((f, v / total) for f, v in imp), key=lambda t: (-t[1], t[0]))
    rows = [(f, float(v), i + 1) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")
