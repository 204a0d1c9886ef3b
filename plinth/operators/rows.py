"""Row identity: exact-repeat removal, first-row-per-key and a distributed global row index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back with a cut lineage.

    Needed wherever two branches of a plan must see the same partitioning: range bounds are
    sampled per execution and shuffle reads arrive in no fixed order, so re-running the
    lineage may place rows differently. A reliable checkpoint also survives lost executors.
    """
    from plinth.session import require_checkpoint_dir
    require_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` for a join in which it grows with the data.

    Spark judges a table by its compressed files, so one of many repeating values looks small enough to broadcast
    and then fills the driver's memory. This hint has the join shuffle and merge both sides instead.
    """
    return df.hint("merge")


def collapse_repeats(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Drop exact repeated rows.

    When every repeat of ``key`` is known to be an exact copy, passing the key shuffles on
    the key alone instead of hashing whole rows; the result is the same.
    """
    return df.dropDuplicates(key) if key else df.dropDuplicates()


def first_per_key(df: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """Keep the first row of each key by ``order_by`` (which must break ties)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def _by_range(df: DataFrame, order_by: list[Column], partitions: int | None) -> DataFrame:
    """Range-partition by order. Without a count, Spark starts from its shuffle setting and joins
    small neighbouring partitions, so the number follows the size of the data."""
    return df.repartitionByRange(partitions, *order_by) if partitions else df.repartitionByRange(*order_by)


def row_index(df: DataFrame, order_by: list[Column], name: str = "row_idx",
              partitions: int | None = None) -> DataFrame:
    """Consecutive 0-based position of each row in a global order, without a one-task window.

    Rows are range-partitioned and sorted on ``order_by`` (which must be unique per row);
    each partition numbers its rows locally, and a tiny table of per-partition counts gives
    every partition its starting offset. Only the offsets table (one row per partition)
    is broadcast, so the work stays spread over all tasks at any scale.
    """
    ranged = _by_range(df, order_by, partitions).sortWithinPartitions(*order_by)
    tagged = materialize(ranged.withColumn("_mid", F.monotonically_increasing_id()))
    tagged = (tagged.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
              .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    out = tagged.join(F.broadcast(offsets), "_part", "left")
    return (out.withColumn(name, F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local"))
            .drop("_mid", "_part", "_local", "_off"))


def running_sums(df: DataFrame, order_by: list[Column], cols: list[str], prefix: str = "cum_",
                 partitions: int | None = None) -> DataFrame:
    """Inclusive running sums of ``cols`` in a global order, computed without a one-task window.

    Rows are range-partitioned on ``order_by`` (unique per row); each range partition sums
    locally and adds the totals of all earlier partitions, taken from a table with one row
    per partition.
    """
    ranged = materialize(_by_range(df, order_by, partitions).withColumn("_part", F.spark_partition_id()))
    local_w = Window.partitionBy("_part").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumns({f"_l_{c}": F.sum(c).over(local_w) for c in cols})
    totals = ranged.groupBy("_part").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                                       for c in cols])
    out = local.join(F.broadcast(offsets), "_part", "left")
    return (out.withColumns({f"{prefix}{c}": F.col(f"_o_{c}") + F.col(f"_l_{c}") for c in cols})
            .drop("_part", *[f"_l_{c}" for c in cols], *[f"_o_{c}" for c in cols]))


def dedupe_first(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Keep the first row per key by ``order_by`` (ascending; later columns break ties).

    A ``min_by`` aggregate over the whole row is combined map-side, so a key holding most
    rows is reduced by every task rather than sorted in one (``dropDuplicates`` would keep
    an arbitrary row).
    """
    rest = [c for c in df.columns if c not in keys]
    best = F.min_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in order_by]))
    return df.groupBy(*keys).agg(best.alias("_row")).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]) \
        .select(*df.columns)


def best_per_group(trials: DataFrame, group: str, score: str, order_col: str, maximize: bool = True,
                   state_col: str | None = "state", complete: str = "COMPLETE") -> DataFrame:
    """Best completed trial per group; the earliest (smallest ``order_col``) wins ties.

    One partial ``max_by``/``min_by`` aggregate over the whole row.
    """
    rows = trials.where(F.col(state_col) == complete) if state_col else trials
    rows = rows.where(F.col(score).isNotNull())
    rest = [c for c in trials.columns if c != group]
    whole = F.struct(*[F.col(c) for c in rest])
    if maximize:
        best = F.max_by(whole, F.struct(F.col(score), -F.col(order_col).cast("double")))
    else:
        best = F.min_by(whole, F.struct(F.col(score), F.col(order_col).cast("double")))
    return rows.groupBy(group).agg(best.alias("_row")).select(group, *[F.col(f"_row.{c}").alias(c) for c in rest]) \
        .select(*trials.columns)


def head_rows(df: DataFrame, order_by: list, n: int = 0) -> DataFrame:
    """First ``n`` rows in ``order_by`` order; 0 keeps every row (sorted).

    A positive ``n`` plans as a take-ordered top-k: each task keeps its own best ``n`` and only
    those are merged.
    """
    ordered = df.orderBy(*order_by)
    return ordered.limit(n) if n > 0 else ordered


def top_k(df: DataFrame, score: str, k: int, name: str) -> DataFrame:
    """The ``k`` highest-scoring rows, ties by ascending ``name``; a top-k report."""
    return df.orderBy(F.desc(score), F.asc(name)).limit(k)


def accepted_runs(runs: DataFrame, value: str, lo: float | None = None, hi: float | None = None) -> DataFrame:
    """Runs whose ``value`` column (or JSON path ``scores.$.name`` given as ``'scores:name'``) lies in [lo, hi]."""
    if ":" in value:
        col, key = value.split(":", 1)
        v = F.get_json_object(F.col(col), f"$.{key}").cast("double")
    else:
        v = F.col(value).cast("double")
    cond = v.isNotNull()
    if lo is not None:
        cond = cond & (v >= lo)
    if hi is not None:
        cond = cond & (v <= hi)
    return runs.where(cond)


def union_tagged(frames: dict[str, DataFrame], tag_col: str = "source") -> DataFrame:
    """Stack frames by column name with a source tag, keeping duplicates; missing columns are null."""
    out = None
    for tag, df in frames.items():
        t = df.withColumn(tag_col, F.lit(tag))
        out = t if out is None else out.unionByName(t, allowMissingColumns=True)
    return out


def split_by_tag(df: DataFrame, tag: str, tag_col: str = "source") -> DataFrame:
    """The rows of one source of a tagged union, without the tag column."""
    return df.where(F.col(tag_col) == tag).drop(tag_col)


def distinct_union(frames: list[DataFrame], col: str) -> DataFrame:
    """Distinct non-null values (array elements are flattened) of ``col`` across all frames."""
    out = None
    for df in frames:
        c = F.explode(col) if df.schema[col].dataType.typeName() == "array" else F.col(col)
        v = df.select(c.alias(col))
        out = v if out is None else out.unionByName(v)
    return out.where(F.col(col).isNotNull()).distinct()
