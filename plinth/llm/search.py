"""Rank documents for search items by their matched terms, evaluating groups of equal matches by falling bounds.

Terms are runs of ASCII letters, digits and characters beyond ASCII; only A-Z are lower-cased. A first pass counts each
document's terms that any item asks for. A second pass takes these counts in blocks. For an item, every document gets a
mask with a bit for each of the item's terms that it holds, and documents with equal masks form a group. No document
of a group can score more than the best values of its terms in the block together, so groups are evaluated by falling
bounds until the next bound is below the last of the best documents found so far. Each task hands on only its best.

Items are handled in sets of bounded size, each with a pass of its own over the documents.

Defined cases: documents and items without terms match nothing; repeated rows of documents rank one by one; rows with
the same item id are one item with the terms of all; a null document id comes last among equal scores; empty tables give
an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plinth.session import require_checkpoint_dir

# Lower-cases A-Z and turns every ASCII character that is neither letter nor digit into a space.
TERM_BYTES = bytes(byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in bytes(range(256)).lower())
MASK_BITS = 31
SET_BYTES = 1 << 24
FIRST_DOCUMENTS = 32


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    """How much a term tells: the rarer, the more."""
    return floor(1_000 * log((2 * documents + 2) / (2 * holding + 1)))


def _count_terms(vocabulary):
    """Per document its number of terms, and how often it has each of the vocabulary's."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            lengths, sizes, terms, times = [], [0], [], []
            for text in batch.column(1).to_pylist():
                words = terms_of(text)
                lengths.append(len(words))
                for word, number in Counter(words).items():
                    if word in known:
                        terms.append(known[word])
                        times.append(number)
                sizes.append(len(terms))
            offsets = pa.array(sizes, pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(terms, pa.int32())),
                pa.ListArray.from_arrays(offsets, pa.array(times, pa.int64()))], ["id", "length", "terms", "times"])
    return count


class Block:
    """The counted terms of some documents, with the value that each term adds to its document's score."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, documents: int, length: int):
        sizes = batch.column(2).value_lengths().to_numpy()
        self.ids, self.ends = batch.column(0), np.cumsum(sizes)
        self.begins = self.ends - sizes
        self.terms, times = batch.column(2).flatten().to_numpy(), batch.column(3).flatten().to_numpy()
        self.of = np.repeat(np.arange(len(sizes)), sizes)
        damping = 10 + 90 * batch.column(1).to_numpy() * documents // length
        self.values = weights[self.terms] * (1_000_000_000 * times // (1_000 * times + 8 * damping[self.of]))
        self.by_term = np.argsort(self.terms, kind="stable")
        places = np.searchsorted(self.terms[self.by_term], np.arange(len(weights) + 1))
        self.postings = [self.of[self.by_term[start:stop]] for start, stop in zip(places, places[1:])]
        self.highest = np.zeros(len(weights), np.int64)
        np.maximum.at(self.highest, self.terms, self.values)

    def groups(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents in order of falling bounds, those with the same mask of terms together, and their bounds."""
        group, bounds = np.zeros(len(self.begins), np.int64), np.zeros(1, np.int64)
        for at in range(0, len(terms), MASK_BITS):
            some = terms[at:at + MASK_BITS]
            mask = group << MASK_BITS
            for bit, term in enumerate(some):
                mask[self.postings[term]] |= 1 << bit
            masks, group = np.unique(mask, return_inverse=True)
            held = masks[:, None] >> np.arange(len(some)) & 1
            bounds = bounds[masks >> MASK_BITS] + held @ self.highest[some]
        order = np.argsort(-bounds[group], kind="stable")
        return order, bounds[group][order]

    def scores(self, documents: np.ndarray, asked: np.ndarray) -> np.ndarray:
        """Exact scores of documents for the terms marked in ``asked``."""
        sizes = (self.ends - self.begins)[documents]
        entries = np.arange(sizes.sum()) + np.repeat(self.begins[documents] - np.cumsum(sizes) + sizes, sizes)
        totals = np.concatenate([[0], np.cumsum(self.values[entries] * asked[self.terms[entries]])])
        ends = np.cumsum(sizes)
        return totals[ends] - totals[ends - sizes]


def _order(found: tuple) -> tuple:
    score, doc_id = found
    return -score, doc_id is None, doc_id


def best_of_block(block: Block, terms: np.ndarray, best: list[tuple], top: int) -> list[tuple]:
    """The ``top`` pairs of score and id among ``best`` and the documents of a block."""
    order, bounds = block.groups(terms)
    asked = np.zeros(len(block.highest), bool)
    asked[terms] = True
    start, size = 0, FIRST_DOCUMENTS
    while start < len(order) and bounds[start] >= (best[-1][0] if len(best) == top else 1):
        some = order[start:start + size]
        scores = block.scores(some, asked)
        good = scores >= (best[-1][0] if len(best) == top else 1)
        ids = block.ids.take(pa.array(some[good])).to_pylist()
        best = sorted([*best, *zip(scores[good].tolist(), ids)], key=_order)[:top]
        start, size = start + size, size * 2
    return best


def _search(items, top: int, schema: pa.Schema):
    """The best documents of a task for each item."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weights, documents, length = items.value
        best: list[list[tuple]] = [[] for _ in asked]
        for batch in batches:
            block = Block(batch, weights, documents, length)
            best = [best_of_block(block, terms, found, top) for terms, found in zip(asked, best)]
        rows = [(item, doc_id, score) for item, found in enumerate(best) for score, doc_id in found]
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(
            zip(*rows) if rows else ([], [], []), schema)], schema=schema)
    return search


def _item_sets(items: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple]]:
    """Ids and terms of the items, in sets whose texts have about SET_BYTES together."""
    total = items.agg(F.sum(F.octet_length(text_col))).head()[0] or 0
    sets = total // SET_BYTES + 1
    numbered = items.select(F.col(item_col).alias("item"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")
                            ).withColumn("set", F.pmod(F.xxhash64("item"), F.lit(sets)))
    for number in range(sets):
        terms: dict = {}
        for row in numbered.where(F.col("set") == number).toLocalIterator():
            terms.setdefault(row["item"], set()).update(terms_of(bytes(row["text"])))
        yield [(item, sorted(found)) for item, found in terms.items()]


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``top`` documents of each item: its id, ``rank`` from 1, the document's id and ``score``."""
    require_checkpoint_dir(docs.sparkSession)
    parts = [_ranked_set(docs, items, found, top, id_col, text_col, item_col)
             for found in _item_sets(items, item_col, item_text_col)]
    first = Window.partitionBy("item").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
    return (reduce(DataFrame.unionByName, parts).withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= top)
            .select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score"))


def _ranked_set(docs: DataFrame, items: DataFrame, found: list[tuple], top: int, id_col: str, text_col: str,
                item_col: str) -> DataFrame:
    spark = docs.sparkSession
    id_type = docs.schema[id_col].dataType
    vocabulary = {term: number for number, term in enumerate(sorted({term for _, terms in found for term in terms}))}
    counted = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")).mapInArrow(
        _count_terms(spark.sparkContext.broadcast(vocabulary)),
        f"id {id_type.simpleString()}, length long, terms array<int>, times array<long>").where("length > 0").checkpoint()
    documents, length = counted.agg(F.count(F.lit(1)), F.sum("length")).head()
    weights = np.zeros(len(vocabulary), np.int64)
    # One row for each term of the set's items, which are bounded.
    for term, holding in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = term_weight(documents, holding)
    asked = [np.array([vocabulary[term] for term in terms], np.int64) for _, terms in found]
    schema = pa.schema([("number", pa.int32()), ("id", _arrow_type(counted)), ("score", pa.int64())])
    shared = spark.sparkContext.broadcast((asked, weights, documents, length))
    # As many tasks as there are cores, so that the lists of best documents stay few however many documents there are.
    best = counted.coalesce(spark.sparkContext.defaultParallelism * 2).mapInArrow(
        _search(shared, top, schema), f"number int, id {id_type.simpleString()}, score long")
    names = spark.createDataFrame([(number, item) for number, (item, _) in enumerate(found)],
                                  f"number int, item {items.schema[item_col].dataType.simpleString()}")
    return best.join(F.broadcast(names), "number").drop("number")


def _arrow_type(counted: DataFrame) -> pa.DataType:
    return counted.select("id").limit(0).toArrow().schema.field(0).type
