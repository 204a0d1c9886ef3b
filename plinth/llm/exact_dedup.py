"""Exact duplicates by sorting contents.

Rows are range-partitioned by the start of their normalised text and a digest of a few slices of
it, with splitters that Spark samples, and sorted within each partition. Equal texts then lie next
to each other, and a window over the full text compares neighbours and picks the row that stays.

Splitters stay short, however long the texts are. A text that very many rows share is dealt to
several partitions (salted); the winners of its parts meet in a second, small comparison.

Defined cases: a null text counts as empty; a null id loses against any other; of repeated rows with
the same id, one stays; an empty table gives an empty result. Other columns of the input are carried
untouched, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plinth.llm.words import lower_ascii
from plinth.session import require_checkpoint_dir

KEYS = ["start", "digest", "part"]
HOT_TEXTS = 10_000


def _slices_digest(text: Column) -> Column:
    """Equal for texts that are equal but for the case of A-Z; reads four short slices."""
    length = F.char_length(text)
    slices = [lower_ascii(F.substring(text, F.floor(length * at / 4).cast("int") + 1, F.lit(48)))
              for at in (1, 2, 3)]
    return F.xxhash64(length, *slices, lower_ascii(F.substring(text, -48, 48)))


def _keyed(docs: DataFrame, id_col: str, text_col: str, part_rows: int) -> DataFrame:
    """Each row with its sort keys; ``part`` is over 0 only for texts that many rows share."""
    text = F.coalesce(F.col(f"row.{text_col}"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row")).select(
        "row", lower_ascii(F.substring(text, 1, 24)).alias("start"), _slices_digest(text).alias("digest"))
    # At most HOT_TEXTS digests can have more rows than this, so the broadcast is bounded.
    most = max(part_rows, docs.count() // HOT_TEXTS)
    hot = rows.groupBy("digest").count().where(F.col("count") > most)
    parts = F.ceil(F.col("count") / most)
    salt = F.pmod(F.xxhash64(f"row.{id_col}"), parts) + 1
    return (rows.join(F.broadcast(hot), "digest", "left")
            .withColumn("part", F.coalesce(salt, F.lit(0)).cast("int")).drop("count"))


def _compared(rows: DataFrame, id_col: str, text_col: str, largest: bool) -> DataFrame:
    """Sort by content and compare neighbours: the id that stays, the rows of the group, the place in it."""
    ranged = rows.repartitionByRange(*KEYS).withColumn(
        "norm", lower_ascii(F.coalesce(F.col(f"row.{text_col}"), F.lit(""))))
    same = Window.partitionBy(*KEYS, "norm")
    key = F.col(f"row.{id_col}")
    first = same.orderBy(key.desc_nulls_last() if largest else key.asc_nulls_last())
    return (ranged.withColumn("place", F.row_number().over(first))
            .withColumn("keep_id", (F.max(key) if largest else F.min(key)).over(same))
            .withColumn("group_size", F.count(F.lit(1)).over(same)))


def label_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           keep: str = "smallest", part_rows: int = 500) -> DataFrame:
    """One row per input row: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``keep`` names the id that stays in a group of equal texts: ``smallest`` or ``largest``.
    """
    largest = keep == "largest"
    require_checkpoint_dir(docs.sparkSession)
    rows = _keyed(docs.select(id_col, text_col), id_col, text_col, part_rows)
    thin = _compared(rows, id_col, text_col, largest).select(
        F.col(f"row.{id_col}").alias(id_col), "keep_id", "group_size", "place", "part",
        F.sha2("norm", 256).alias("text_sha256")).checkpoint()
    whole, split = thin.where("part = 0").drop("part"), thin.where("part > 0")
    best = F.max("keep_id") if largest else F.min("keep_id")
    met = (split.where("place = 1").groupBy("text_sha256")
           .agg(best.alias("best_id"), F.sum("group_size").alias("size")))
    joined = split.join(met, "text_sha256").select(
        id_col, F.col("best_id").alias("keep_id"), F.col("size").alias("group_size"),
        F.when(split["keep_id"].eqNullSafe(F.col("best_id")), F.col("place")).otherwise(0).alias("place"),
        "text_sha256")
    return whole.unionByName(joined).select(
        id_col, "keep_id", "group_size", (F.col("place") == 1).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          keep: str = "smallest", part_rows: int = 500) -> DataFrame:
    """The rows that stay, with all their columns."""
    largest = keep == "largest"
    rows = _keyed(docs, id_col, text_col, part_rows)
    whole = _compared(rows.where("part = 0"), id_col, text_col, largest).where("place = 1")
    split = _compared(rows.where("part > 0"), id_col, text_col, largest).where("place = 1")
    again = _compared(split.select("row", "start", "digest", F.lit(0).alias("part")),
                      id_col, text_col, largest).where("place = 1")
    return whole.select("row.*").unionByName(again.select("row.*"))
