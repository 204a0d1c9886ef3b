"""Mix sources to target weights by weighted sampling without replacement.

Each source gets a target number of words. Whole passes over the source (epochs) come first. The
rest of the target is a weighted sample: a document draws an exponential key scaled by its quality
weight, -ln(u) / weight, and documents are taken in the order of their keys until their sizes add up
to the budget. Where the next document is too large, later ones that fit fill the gap, and last one
closing document of the size nearest to what is still missing.

Keys come from a hash of the document's id, so reruns take the same documents. To add up sizes in key
order without one task per source, keys fall into buckets of a bounded number of rows. Sums per
bucket tell in which bucket the budget ends, and only that bucket is sorted.

Defined cases: null and blank texts have size 0 and are never needed; a null source is a source of its
own, last in order; repeated rows with the same id and size are taken together; an empty table gives
an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plinth.llm.tables import broadcast_if_small
from plinth.llm.words import word_count
from plinth.session import require_checkpoint_dir

LEAST_QUALITY = 0.25
BUCKET_ROWS = 20_000
FILLS = 3


def wordlike_quality(text: Column, size: Column) -> Column:
    """Quality weight from the text alone: full for words of 3 to 12 characters on average."""
    return F.when(F.char_length(text).between(size * 3, size * 13), 1.0).otherwise(LEAST_QUALITY)


def _drawn(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    """Per row its source, id, size and sampling place (key first, then id and size for ties)."""
    text = F.col(f"row.{text_col}")
    sized = docs.select(F.struct("*").alias("row")).withColumn("size", word_count(text))
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col(f"row.{id_col}")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    key = -F.log(u) / wordlike_quality(text, F.col("size"))
    return sized.select(
        "row", "size", F.col(f"row.{source_col}").alias("source"),
        F.struct(key.alias("key"), F.col(f"row.{id_col}").alias("id"), F.col("size").alias("size")).alias("place"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_epochs: int) -> DataFrame:
    """Share the words of all sources by weight; no source gets over ``most_epochs`` times its size.

    ``sizes`` has ``source`` and ``source_size``. Sources in code-point order, null last, get the
    weights in turn. The excess of a source at its limit is shared again by weight. Sorted by
    limit / weight, the level at which the words run out is the largest of the levels that result
    from holding the first sources at their limits.
    """
    # The windows below run over one row per source.
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights) + 1
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    everything = Window.partitionBy()
    before = F.sum("limit").over(by_limit) - F.col("limit")
    rest = F.sum("weight").over(everything) - F.sum("weight").over(by_limit) + F.col("weight")
    return (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn))
            .withColumn("limit", F.col("source_size") * float(most_epochs))
            .withColumn("level", (F.sum("source_size").over(everything) - before) / rest)
            .withColumn("target", F.least("limit", F.max("level").over(everything) * F.col("weight")))
            .drop("limit", "level"))


def _bucket() -> Column:
    """Bucket of a row's key. Keys are spread so that none gets over 1 / LEAST_QUALITY times its share."""
    spread = 1 - F.exp(-F.col("place.key") * LEAST_QUALITY)
    return F.floor(spread * F.ceil(F.col("source_rows") / BUCKET_ROWS))


def _cuts(drawn: DataFrame, sources: DataFrame) -> DataFrame:
    """Per source the bucket where the budget ends, what is taken there, and the closing document's place.

    Each cut takes the rows up to a place in key order whose size still fitted when it was made.
    """
    short = sources.where("budget > 0").select(F.col("source").alias("of"), "source_rows", "budget")
    rows = (drawn.join(broadcast_if_small(short), F.col("source").eqNullSafe(F.col("of")))
            .select("source", "place", "size", "budget", _bucket().alias("bucket")))
    buckets = rows.groupBy("source", "bucket").agg(F.sum("size").alias("words"), F.first("budget").alias("budget"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
    last = (buckets.withColumn("before", before)
            .where((F.col("before") <= F.col("budget")) & (F.col("budget") < F.col("before") + F.col("words")))
            .select(F.col("source").alias("of"), F.col("bucket").alias("last"), "before"))
    ending = (rows.join(last, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("last")))
              .withColumn("missing", F.col("budget") - F.col("before")).withColumn("taken", F.lit(False)))
    whole = Window.partitionBy("source")
    for turn in range(FILLS):
        fits = ~F.col("taken") & (F.col("size") <= F.col("missing"))
        so_far = F.sum(F.when(fits, F.col("size")).otherwise(0)).over(whole.orderBy("place"))
        ending = (ending.withColumn("now", fits & (so_far <= F.col("missing")))
                  .withColumn(f"cut{turn}", F.struct(F.col("missing").alias("most"),
                                                     F.max(F.when(F.col("now"), F.col("place"))).over(whole).alias("upto")))
                  .withColumn("missing", F.col("missing") - F.sum(F.when(F.col("now"), F.col("size")).otherwise(0)).over(whole))
                  .withColumn("taken", F.col("taken") | F.col("now")))
    gap = F.abs(F.col("size") - F.col("missing"))
    closing = F.min(F.when(~F.col("taken") & (gap < F.col("missing")), F.struct(gap.alias("gap"), "place")))
    cuts = F.array(*[F.first(f"cut{turn}") for turn in range(FILLS)])
    return (ending.groupBy("source", "last").agg(cuts.alias("cuts"), closing.alias("closing"))
            .select(F.col("source").alias("of"), "last", "cuts", F.col("closing.place").alias("closing")))


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: tuple[float, ...] = (5, 2, 1), most_epochs: int = 3, seed: int = 0) -> DataFrame:
    """Each input row (struct ``row``) with ``size``, ``source_size``, ``target`` and ``copies``, the times it is taken."""
    require_checkpoint_dir(docs.sparkSession)
    drawn = _drawn(docs, id_col, text_col, source_col, seed)
    thin = drawn.drop("row").checkpoint()
    sizes = thin.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_rows"))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    sources = (source_targets(sizes, weights, most_epochs).withColumn("epochs", epochs)
               .withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size")).checkpoint())
    cuts = _cuts(thin, sources)
    plan = (sources.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left")
            .drop("of", "weight", "budget").withColumnRenamed("source", "of").checkpoint())
    within = F.exists("cuts", lambda cut: (F.col("size") <= cut["most"]) & (F.col("place") <= cut["upto"]))
    extra = ((_bucket() < F.col("last")) | ((_bucket() == F.col("last")) & within)
             | (F.col("place") == F.col("closing")))
    return (drawn.join(broadcast_if_small(plan), F.col("source").eqNullSafe(F.col("of")))
            .select("row", "size", "source_size", "target",
                    (F.col("epochs") + F.coalesce(extra, F.lit(False)).cast("long")).alias("copies")))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: the input rows, each as often as the plan takes it. Options as in ``plan_mix``."""
    mixed = plan_mix(docs, **options).where("copies > 0")
    return (mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))
