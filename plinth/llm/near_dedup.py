"""Near duplicates by MinHash signatures in an inverted index.

A document's set holds its distinct word shingles. Documents with equal sets form a class, and only one
of them is compared. Every signature coordinate with its value is a posting, and two sets of the wanted
similarity have at least ``matches`` of the ``COORDINATES`` postings in common (of pairs at exactly that
similarity 1 in 100,000 has fewer, and of more similar ones still fewer). So they share one of the
``COORDINATES - matches + 1`` rarest postings of each, and only these prefixes are merged; long lists of
frequent postings are skipped and looked up in the signatures of the pairs found. Pairs with enough
collisions are confirmed on the full sets.

A list of thousands of near copies would give millions of pairs. So in a few rounds each component first proposes
links to the largest component of its lists, and what they join counts as one from then on. Only pairs that are still in
different components of a list are compared, in blocks of bounded size.

Defined cases: texts without words are linked with nothing; a text with fewer words than a shingle is one
shingle; a null text counts as empty; a null id is larger than any other; repeated rows are in one
component, of which one row is kept; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plinth.llm.components import connected_components
from plinth.llm.ids import accepts_any_id
from plinth.llm.shingles import mixed, sequence_hashes, word_hashes
from plinth.llm.tables import broadcast_if_small
from plinth.session import require_checkpoint_dir

COORDINATES = 64
SKETCH_BYTES = 512
FACTORS = np.random.default_rng(64).integers(
    0, 2**63, COORDINATES + SKETCH_BYTES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LAST_ID = 2**63 - 1
BLOCK_ROWS = 2_000
GROUP_ROWS = 20_000
# Most links that a component proposes in each round: more once few are left over.
LINKS_BY_ROUND = (2, 6)


def shingle_set(text: str, width: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text, its letters A-Z lower-cased."""
    return np.unique(sequence_hashes(word_hashes(text.encode().lower()), width))


def _least(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Per factor the smallest of the shingles' values in an order of its own."""
    least = np.full(len(factors), 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 1_024):
        np.minimum(least, np.multiply.outer(factors, shingles[at:at + 1_024]).min(axis=1), out=least)
    return mixed(least)


def signature(shingles: np.ndarray) -> np.ndarray:
    return (_least(shingles, FACTORS[:COORDINATES]) >> np.uint64(33)).astype(np.int32)


def sketch(shingles: np.ndarray) -> bytes:
    """More coordinates, with one byte each, to estimate the similarity of two sets closely."""
    return (_least(shingles, FACTORS[COORDINATES:]) >> np.uint64(56)).astype(np.uint8).tobytes()


def needed_matches(percent: int, coordinates: int = COORDINATES, missed: float = 1e-5) -> int:
    """Coordinates that all but ``missed`` of the pairs at this similarity have in common."""
    p, total = percent / 100, 0.0
    for matches in range(coordinates + 1):
        total += comb(coordinates, matches) * p**matches * (1 - p)**(coordinates - matches)
        if total > missed:
            return max(1, matches)
    return coordinates


def _digest(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def _signed(docs: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, width) for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "text_key": batch["text_key"], "size": [len(s) for s in sets],
                                "digest": [_digest(s) for s in sets], "signature": [signature(s) for s in sets]})

    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.coalesce(id_col, F.lit(LAST_ID)).alias("id"), text.alias("text"), F.xxhash64(text).alias("text_key")
                       ).mapInPandas(sign, "id long, text_key long, size long, digest binary, signature array<int>")


def _prefixes(classes: DataFrame, matches: int) -> DataFrame:
    """Per class that can have a partner the rarest of its postings that others have too."""
    posts = classes.select("class", F.posexplode("signature").alias("at", "value")).select(
        "class", (F.shiftleft(F.col("at").cast("long"), 32) + F.col("value")).alias("post"))
    shared = posts.join(posts.groupBy("post").count().where("count > 1"), "post")
    rare_first = F.sort_array(F.collect_list(F.struct("count", "post")))
    return (shared.groupBy("class").agg(rare_first.alias("posts")).where(F.size("posts") >= matches)
            .select("class", F.slice("posts", F.lit(1), F.size("posts") - matches + 1)["post"].alias("posts")))


def _candidate_sets(docs: DataFrame, classes: DataFrame, width: int, text_col: str) -> DataFrame:
    """The full shingle sets of the given classes, from their texts, and their sketches."""
    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, width) for text in batch["text"]]
            same = [_digest(s) == bytes(digest) for s, digest in zip(sets, batch["digest"])]
            yield pd.DataFrame({"class": batch["class"], "shingles": [s.tobytes() for s in sets],
                                "sketch": list(map(sketch, sets))})[same]

    texts = docs.select(F.col(text_col).alias("text")).withColumn("text_key", F.xxhash64("text"))
    wanted = classes.select("class", "text_key", "digest")
    return (texts.join(broadcast_if_small(wanted), "text_key").select("class", "digest", "text")
            .mapInPandas(collect, "class long, shingles binary, sketch binary")
            .groupBy("class").agg(F.first("shingles").alias("shingles"), F.first("sketch").alias("sketch")))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets have at least this similarity."""
    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        found = []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            common = len(a) + len(b) - len(np.union1d(a, b))
            found.append(100 * common >= percent * (len(a) + len(b) - common))
        return pd.Series(found, dtype=bool)

    return (pairs.join(sets.select(F.col("class").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("class").alias("b"), F.col("shingles").alias("right")), "b")
            .where(similar("left", "right")).select("a", "b"))


def _first_links(lists: DataFrame, classes: DataFrame, components: DataFrame, percent: int, most: int) -> DataFrame:
    """Up to ``most`` links for each component, each with the component that has most members in a list that both are in.

    Each component of a list sends one member whose size allows the similarity. Of several links, those that most lists
    suggest come first, since the two are most alike.
    """
    order = F.xxhash64("class", F.lit(most))
    members = (lists.join(components, F.col("class") == F.col("node")).join(classes.select("class", "size"), "class")
               .groupBy("post", "component").agg(F.count(F.lit(1)).alias("members"), F.min(F.struct(order, "class", "size")).alias("one")))
    heads = members.groupBy("post").agg(F.max(F.struct("members", -F.col("component"), "one")).alias("head"), F.count(F.lit(1)).alias("parts"))
    size, other = F.col("one.size"), F.col("head.one.size")
    near = F.least(size, other) * 100 >= F.greatest(size, other) * percent
    links = (members.join(heads.where("parts > 1"), "post").where((F.col("one.class") != F.col("head.one.class")) & near)
             .groupBy("component", F.col("head.one.class").alias("a"), F.col("one.class").alias("b")).count())
    best = Window.partitionBy("component").orderBy(F.desc("count"), "a", "b")
    return links.withColumn("place", F.row_number().over(best)).where(F.col("place") <= most).select("a", "b")


def _contracted(components: DataFrame, links: DataFrame) -> DataFrame:
    """The components (``node``, ``component``) after these links between nodes are added."""
    def named(end: str) -> DataFrame:
        return components.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}"))

    between = (links.join(named("a"), "a").join(named("b"), "b").where("of_a <> of_b")
               .select(F.col("of_a").alias("a"), F.col("of_b").alias("b")).distinct().checkpoint())
    if between.isEmpty():
        return components
    joined = connected_components(between).select(F.col("node").alias("component"), F.col("component").alias("after"))
    return (components.join(joined, "component", "left").select("node", F.coalesce("after", "component").alias("component"))
            .checkpoint())


def _links_across(lists: DataFrame, classes: DataFrame, sketches: DataFrame, components: DataFrame,
                  percent: int) -> DataFrame:
    """Pairs of one list in different components, with enough collisions in signature and sketch; each pair once.

    Members of a list's largest component are not compared with each other; the others are compared with
    all. Lists over BLOCK_ROWS are cut into blocks, and each pair of blocks is a group of its own.
    """
    members = (lists.join(components, F.col("class") == F.col("node"), "left")
               .select("post", "class", F.coalesce("component", "class").alias("component")))
    parts = members.groupBy("post", "component").count()
    mixed_lists = (parts.groupBy("post").agg(F.max_by("component", "count").alias("main"), F.sum("count").alias("members"),
                                             F.count(F.lit(1)).alias("parts")).where("parts > 1"))
    prefix = "aggregate(collect_list(post), 0L, (bits, post) -> bits | shiftleft(1L, cast(shiftright(post, 32) as int)))"
    described = (lists.groupBy("class").agg(F.expr(prefix).alias("prefix"))
                 .join(classes.select("class", "size", "signature"), "class").join(sketches, "class"))
    rows = (members.join(mixed_lists, "post").join(described, "class")
            .withColumn("blocks", F.ceil(F.col("members") / BLOCK_ROWS).cast("int"))
            .withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    columns = ["post", "class", "component", "size", "prefix", "signature", "sketch"]
    minor = F.col("component") != F.col("main")
    left = rows.where(minor).select(*columns, F.col("block").alias("i"), F.col("other").alias("j"), F.lit(True).alias("left"), minor.alias("minor"))
    right = rows.select(*columns, F.col("other").alias("i"), F.col("block").alias("j"), F.lit(False).alias("left"), minor.alias("minor"))
    groups = lists.count() // GROUP_ROWS + 1
    return (left.unionByName(right).withColumn("group", F.pmod(F.xxhash64("post"), F.lit(groups)))
            .groupBy("group", "i", "j").applyInPandas(_compare_lists(percent), "a long, b long"))


def _compare_lists(percent: int):
    matches, sketch_matches = needed_matches(percent), needed_matches(percent, SKETCH_BYTES)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = [np.empty((0, 2), np.int64)]
        for post, members in rows.groupby("post"):
            left, right = members[members["left"]], members[~members["left"]]
            if not len(left) or not len(right):
                continue
            right_signatures = np.stack(right["signature"].to_list())
            right_sketches = np.frombuffer(b"".join(right["sketch"]), np.uint8).reshape(-1, SKETCH_BYTES)
            step = max(1, 2**22 // right_signatures.size)
            for at in range(0, len(left), step):
                part = left.iloc[at:at + step]
                equal = np.stack(part["signature"].to_list())[:, None, :] == right_signatures[None]

                def column(name: str) -> tuple[np.ndarray, np.ndarray]:
                    return part[name].to_numpy()[:, None], right[name].to_numpy()[None]

                (a, b), (size_a, size_b), (of_a, of_b) = column("class"), column("size"), column("component")
                once = ~right["minor"].to_numpy()[None] | (a < b)
                near = 100 * np.minimum(size_a, size_b) >= percent * np.maximum(size_a, size_b)
                i, j = np.nonzero((equal.sum(axis=2) >= matches) & (of_a != of_b) & near & once)
                prefix_a, prefix_b = column("prefix")
                in_both = (prefix_a[i, 0] & prefix_b[0, j])[:, None] >> np.arange(COORDINATES) & 1
                # A pair counts in the first list that both have in their prefixes, and in no other.
                first = (equal[i, j] & (in_both == 1)).argmax(axis=1) == post >> 32
                i, j = i[first], j[first]
                sketches = np.frombuffer(b"".join(part["sketch"]), np.uint8).reshape(-1, SKETCH_BYTES)
                alike = (sketches[i] == right_sketches[j]).sum(axis=1) >= sketch_matches
                found.append(np.stack([a[i, 0], b[0, j]], axis=1)[alike])
        return pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    return compare


@accepts_any_id("component_id")
def label_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``percent`` / 100. ``component_id`` is the smallest id that a document reaches over links, and ``kept``
    marks its row.
    """
    return _labelled(docs, width, percent, id_col, text_col).select(
        F.nullif("id", F.lit(LAST_ID)).alias(id_col), F.col("size").alias("n_shingles"),
        F.nullif("label", F.lit(LAST_ID)).alias("component_id"), "kept")


@accepts_any_id()
def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """One row of each component, with all its columns."""
    kept = _labelled(docs, width, percent, id_col, text_col).where("kept").select("id", "text_key")
    rows = docs.select(F.struct("*").alias("row")).withColumns({
        "id": F.coalesce(F.col(f"row.{id_col}"), F.lit(LAST_ID)),
        "text_key": F.xxhash64(F.coalesce(F.col(f"row.{text_col}"), F.lit("")))})
    # Rows with the same id and text are the same document.
    same = Window.partitionBy("id", "text_key").orderBy("id")
    return (rows.join(kept, ["id", "text_key"], "left_semi").withColumn("place", F.row_number().over(same))
            .where("place = 1").select("row.*"))


def _labelled(docs: DataFrame, width: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    matches = needed_matches(percent)
    require_checkpoint_dir(docs.sparkSession)
    signed = (_signed(docs, width, id_col, text_col).withColumn("row", F.monotonically_increasing_id()).checkpoint())
    of_digest = signed.where("size > 0").groupBy("digest").agg(F.min("row").alias("class"), F.min(F.struct("id", "row")).alias("first"))
    of_digest = of_digest.checkpoint()
    classes = of_digest.select("class").join(signed, F.col("class") == F.col("row")).drop("row", "id").checkpoint()
    prefixes = _prefixes(classes, matches).checkpoint()
    lists = prefixes.select("class", F.explode("posts").alias("post"))
    sets = _candidate_sets(docs, classes.join(prefixes.select("class"), "class"), width, text_col).checkpoint()
    components = prefixes.select(F.col("class").alias("node"), F.col("class").alias("component"))
    for most in LINKS_BY_ROUND:
        components = _contracted(components, _confirmed(_first_links(lists, classes, components, percent, most), sets, percent))
    across = _links_across(lists, classes, sets.select("class", "sketch"), components, percent)
    components = _contracted(components, _confirmed(across, sets, percent))
    linked = of_digest.join(components, F.col("class") == F.col("node"), "left").select(
        "digest", "first", F.coalesce("component", "class").alias("component"))
    least = linked.groupBy("component").agg(F.min("first").alias("least"))
    found = signed.select("id", "row", "size", "digest", "text_key").join(
        linked.join(least, "component").select("digest", "least"), "digest", "left")
    wordless = F.col("size") == 0
    return found.select("id", "text_key", "size", F.when(wordless, F.col("id")).otherwise(F.col("least.id")).alias("label"),
                        (wordless | (F.col("row") == F.col("least.row"))).alias("kept"))
