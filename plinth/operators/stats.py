"""Column statistics: exact and approximate quantiles, profiles, missing-value reports."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plinth.operators.rows import row_index


def _prob_name(p: float) -> str:
    return "p" + f"{p * 100:g}".replace(".", "_").zfill(2)


def to_long(df: DataFrame, cols: list[str], by: list[str] | tuple = (), keep: list[str] | tuple = ()) -> DataFrame:
    """Unpivot ``cols`` into ``(column_name, value double)`` rows, keeping ``by`` and ``keep``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                      for c in cols])
    return (df.select(*by, *keep, F.explode(pairs).alias("_kv"))
            .select(*by, *keep, "_kv.column_name", "_kv.value"))


ACCURACY = 10_000


def exact_quantiles(df: DataFrame, cols: list[str], probs: list[float]) -> DataFrame:
    """Exact, linearly interpolated quantiles of each column (nulls and NaN skipped).

    An approximate pass brackets every quantile closely. The next passes count the values below
    each bracket and, per distinct value, those inside it, so only a few of the values are ever
    sorted and repeated ones weigh nothing. Returns one row per column with a ``pNN`` column per
    probability. Two numbers per column and probability reach the driver.
    """
    numbers = df.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in cols])
    wanted = [(c, p) for c in cols for p in probs]
    found: dict[tuple[str, float], float | None] = {}
    slack = 2 / ACCURACY
    while len(found) < len(wanted):
        found |= _bracketed(numbers, [w for w in wanted if w not in found], slack)
        slack *= 10
    rows = [(c, *[found[c, p] for p in probs]) for c in cols]
    schema = ", ".join(["column_name string", *[f"{_prob_name(p)} double" for p in probs]])
    return df.sparkSession.createDataFrame(rows, schema)


def _bracketed(numbers: DataFrame, wanted: list[tuple[str, float]], slack: float) -> dict[tuple[str, float], float | None]:
    """The wanted quantiles that lie within ``slack`` (a share of the rows) of their approximation."""
    cols = sorted({c for c, _ in wanted})
    levels = sorted({min(1.0, max(0.0, p + side * slack)) for _, p in wanted for side in (-1, 1)})
    near = numbers.agg(*[F.count(c).alias(f"n_{c}") for c in cols],
                       *[F.percentile_approx(c, levels, ACCURACY).alias(f"q_{c}") for c in cols]).first()
    found = {(c, p): None for c, p in wanted if near[f"n_{c}"] == 0}
    open_ = [(c, p) for c, p in wanted if near[f"n_{c}"]]
    if not open_:
        return found
    ends = []
    for c, p in open_:
        at = dict(zip(levels, near[f"q_{c}"]))
        ends.append((at[p - slack] if p - slack > 0 else float("-inf"), at[p + slack] if p + slack < 1 else float("inf")))
    below = numbers.agg(*[F.count_if(F.col(c) < low).alias(str(k)) for k, ((c, _), (low, _)) in enumerate(zip(open_, ends))]).first()
    inside = [F.when(F.col(c).between(low, high), F.struct(F.lit(k).alias("k"), F.col(c).alias("value")))
              for k, ((c, _), (low, high)) in enumerate(zip(open_, ends))]
    counts = (numbers.where(F.coalesce(*inside).isNotNull()).select(F.explode(F.array_compact(F.array(*inside))).alias("one"))
              .groupBy("one.k", "one.value").count())
    positions = [p * (near[f"n_{c}"] - 1) for c, p in open_]
    ranks = F.array(*[F.array(F.lit(math.floor(at) - below[k]), F.lit(math.ceil(at) - below[k])) for k, at in enumerate(positions)])
    upto = F.sum("count").over(Window.partitionBy("k").orderBy("value"))
    hits = (counts.withColumn("upto", upto).withColumn("rank", F.explode(F.element_at(ranks, F.col("k") + 1)))
            .where((F.col("rank") < F.col("upto")) & (F.col("rank") >= F.col("upto") - F.col("count")))
            .select("k", "rank", "value").distinct().collect())
    value = {(r["k"], r["rank"]): r["value"] for r in hits}
    for k, (key, at) in enumerate(zip(open_, positions)):
        low, high = (value.get((k, rank - below[k])) for rank in (math.floor(at), math.ceil(at)))
        if low is not None and high is not None:
            found[key] = low + (high - low) * (at - math.floor(at)) if high != low else low
    return found


def approx_quantiles(df: DataFrame, cols: list[str], probs: list[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (rank error about ``n/accuracy``) in one partial aggregate pass."""
    aggs = [F.percentile_approx(F.col(c).cast("double"), [float(p) for p in probs], accuracy).alias(c) for c in cols]
    row = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("q")) for c in cols])
    long = row.select(F.explode(pairs).alias("kv")).select("kv.column_name", "kv.q")
    return long.select("column_name", *[F.col("q")[i].alias(_prob_name(p)) for i, p in enumerate(probs)])


def moments(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, min, max, mean, sample variance and deviation, and null ratio per column, one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"),
                 F.avg(x).alias(f"{c}__mean"), F.var_samp(x).alias(f"{c}__variance"),
                 F.stddev_samp(x).alias(f"{c}__stddev")]
    row = df.agg(*aggs)
    stats = ["n", "min", "max", "mean", "variance", "stddev"]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               *[F.col(f"{c}__{s}").cast("double" if s != "n" else "bigint").alias(s) for s in stats])
                      for c in cols])
    return row.select("_rows", F.explode(pairs).alias("kv")).select(
        "kv.*", ((F.col("_rows") - F.col("kv.n")) / F.col("_rows")).alias("null_ratio"))


PROFILE_PROBS = [0.01, 0.25, 0.5, 0.75, 0.99]


def profile_columns(df: DataFrame, cols: list[str], approximate: bool = False) -> DataFrame:
    """Count, extremes, moments, quantiles (p01..p99), IQR and null ratio per column."""
    q = approx_quantiles(df, cols, PROFILE_PROBS) if approximate else exact_quantiles(df, cols, PROFILE_PROBS)
    m = moments(df, cols)
    return (m.join(q, "column_name", "left")
            .select("column_name", "n", "min", "max", "mean", "variance", "stddev",
                    "p01", "p25", "p50", "p75", "p99", (F.col("p75") - F.col("p25")).alias("iqr"), "null_ratio"))


def missing_report(df: DataFrame) -> DataFrame:
    """Null, empty-string and single-space counts per column (NaN is not null here)."""
    aggs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        is_str = isinstance(f.dataType, T.StringType)
        aggs += [F.count_if(c.isNull()).alias(f"{f.name}__nulls"),
                 (F.count_if(c == "") if is_str else F.lit(0).cast("bigint")).alias(f"{f.name}__empties"),
                 (F.count_if(c == " ") if is_str else F.lit(0).cast("bigint")).alias(f"{f.name}__spaces")]
    row = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                               F.col(f"`{f.name}__nulls`").alias("nulls"),
                               F.col(f"`{f.name}__empties`").alias("empties"),
                               F.col(f"`{f.name}__spaces`").alias("spaces")) for f in df.schema.fields])
    return row.select(F.explode(pairs).alias("kv")).select("kv.*")


def pearson(x, y):
    """Pearson correlation from moments; 0 when either side is constant (never raises)."""
    n = F.count(F.when(x.isNotNull() & y.isNotNull(), F.lit(1)))
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    cov = F.covar_pop(xs, ys)
    sx, sy = F.stddev_pop(xs), F.stddev_pop(ys)
    return F.when((n > 1) & (sx > 0) & (sy > 0), cov / (sx * sy)).otherwise(F.lit(0.0))


def correlation_pairs(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pairwise-complete Pearson correlation for every ordered pair i < j, in one aggregate pass.

    The pass is a single partial aggregate, so its cost is rows x pairs with no shuffle of rows;
    the result has one row per pair.
    """
    aggs = []
    pairs = [(i, j) for i in range(len(cols)) for j in range(i + 1, len(cols))]
    for i, j in pairs:
        aggs.append(pearson(F.col(cols[i]).cast("double"), F.col(cols[j]).cast("double")).alias(f"r_{i}_{j}"))
    row = df.agg(*aggs)
    arr = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(cols[i]).alias("a"),
                             F.lit(cols[j]).alias("b"), F.col(f"r_{i}_{j}").alias("r")) for i, j in pairs])
    return row.select(F.explode(arr).alias("kv")).select("kv.*")



def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Square pairwise-complete Pearson matrix in long form ``(a, b, r)``, diagonal 1, symmetric.

    Built from the one-pass pair aggregate; constant columns correlate 0 with everything else.
    """
    pairs = correlation_pairs(df, cols) if len(cols) > 1 else None
    diag = df.sparkSession.createDataFrame([(c, c, 1.0) for c in cols], "a string, b string, r double")
    if pairs is None:
        return diag
    upper = pairs.select("a", "b", "r")
    return diag.unionByName(upper).unionByName(upper.select(F.col("b").alias("a"), F.col("a").alias("b"), "r"))


def target_correlation(df: DataFrame, cols: list[str], target: str) -> DataFrame:
    """Features ranked by guarded Pearson correlation with ``target`` (absolute value first, then name).

    One aggregate pass; returns ``(feature, r, abs_r, rank)`` with rank 1 the strongest.
    """
    y = F.col(target).cast("double")
    row = df.agg(*[pearson(F.col(c).cast("double"), y).alias(f"_r{i}") for i, c in enumerate(cols)])
    arr = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"_r{i}").alias("r")) for i, c in enumerate(cols)])
    long = row.select(F.explode(arr).alias("kv")).select("kv.feature", "kv.r").withColumn("abs_r", F.abs("r"))
    w = Window.orderBy(F.desc("abs_r"), "feature")
    return long.withColumn("rank", F.row_number().over(w))


def tail_contrast(df: DataFrame, cols: list[str], target: str, id_col: str, frac: float = 0.2) -> DataFrame:
    """Per feature: mean over the top ``floor(n*frac)`` rows by target minus the mean over the bottom ones.

    Rows with a null target are left out; ties in the target are broken by ``id_col``. Positions
    come from a distributed row index, so no ordering is done in one task.
    Returns ``(feature, top_mean, bottom_mean, contrast)``.
    """
    rows = df.where(F.col(target).isNotNull())
    idx = row_index(rows, [F.col(target), F.col(id_col)], name="_pos")
    n = rows.count()
    m = int(n * frac)
    top, bottom = F.col("_pos") >= n - m, F.col("_pos") < m
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.avg(F.when(top, x)).alias(f"_t{i}"), F.avg(F.when(bottom, x)).alias(f"_b{i}")]
    row = idx.agg(*aggs)
    arr = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"_t{i}").alias("top_mean"),
                             F.col(f"_b{i}").alias("bottom_mean")) for i, c in enumerate(cols)])
    return (row.select(F.explode(arr).alias("kv")).select("kv.*")
            .withColumn("contrast", F.col("top_mean") - F.col("bottom_mean")))


def fold_summary(scores: DataFrame, fold_col: str = "fold", metrics: list[str] | None = None) -> DataFrame:
    """Metric rows per fold plus one ``Mean`` row: the unweighted mean over folds.

    ``fold`` becomes text so the summary row can carry the label.
    """
    metrics = metrics or [c for c in scores.columns if c != fold_col]
    per_fold = scores.select(F.col(fold_col).cast("string").alias(fold_col), *metrics)
    mean = scores.agg(*[F.avg(c).alias(c) for c in metrics]).select(F.lit("Mean").alias(fold_col), *metrics)
    return per_fold.unionByName(mean)


def count_matrix(df: DataFrame, id_col: str, token_col: str, vocabulary: list[str] | None = None,
                 prefix: str = "") -> DataFrame:
    """One count column per token in the sorted vocabulary, per id; 0 where a token is absent.

    The vocabulary (distinct tokens, when not given) is one small distinct aggregate; a pivot
    with the value list fixed keeps the count a single partial aggregation.
    """
    vocab = vocabulary if vocabulary is not None else sorted(
        r[0] for r in df.where(F.col(token_col).isNotNull()).select(token_col).distinct().collect())
    wide = df.groupBy(id_col).pivot(token_col, vocab).count().fillna(0, subset=vocab)
    return wide.select(id_col, *[F.col(f"`{v}`").cast("bigint").alias(f"{prefix}{v}") for v in vocab])
