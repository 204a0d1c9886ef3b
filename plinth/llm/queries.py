"""Corpus operators applied to the tables of a data folder, each a function ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm.exact_dedup import label_exact_duplicates
from plinth.llm.fingerprints import compare_with_edits
from plinth.llm.mixing import plan_mix
from plinth.llm.near_dedup import label_near_duplicates
from plinth.llm.packing import pack_documents
from plinth.llm.passages import remove_passages
from plinth.llm.personal_data import KINDS, find_personal_data
from plinth.llm.quality import fit_quality, score_quality
from plinth.llm.repeats import remove_repeats
from plinth.llm.search import rank_documents
from plinth.llm.token_counts import token_count
from plinth.llm.url_filter import judge_urls
from plinth.llm.whitening import whiten
from plinth.sources.tables import read_table

# Texts equal but for the case of A-Z form a group; its row with the largest doc_id stays.
EXACT_DUPLICATES_SQL = """
WITH t AS (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                    'abcdefghijklmnopqrstuvwxyz') AS norm FROM documents)
SELECT doc_id, max(doc_id) OVER (PARTITION BY norm) AS keep_id,
       count(*) OVER (PARTITION BY norm) AS group_size,
       row_number() OVER (PARTITION BY norm ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(norm) AS text_sha256
FROM t
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the duplicate that stays in its place: the newest (largest doc_id)."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return label_exact_duplicates(docs, keep="largest")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix takes in which sources weigh 5, 2, 1 in turn."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "source"])
    return plan_mix(docs).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        "row.source", "copies")


# Host, start of the path, and whether the rule blocks.
URL_RULES = [("net", "/", True), ("example.net", "/en/", False), ("example.com", "/de/", True), ("org", "/fr/", False)]

URL_VERDICTS_SQL = """
WITH rules(h, p, verdict) AS (VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
                                     ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')),
parts AS (
    SELECT page_id, url,
           translate(regexp_extract(coalesce(url, ''), '^(?s:.*?)://([^/?#]*)([^?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '^(?s:.*?)://([^/?#]*)([^?#]*)', 2) AS path
    FROM pages)
SELECT page_id, host, path,
       (SELECT arg_max(h || p, length(h || p)) FROM rules
        WHERE (host = h OR ends_with(host, '.' || h)) AND starts_with(path, p)) AS rule,
       coalesce((SELECT arg_max(verdict, length(h || p)) FROM rules
                 WHERE (host = h OR ends_with(host, '.' || h)) AND starts_with(path, p)), 'allow') AS verdict
FROM parts
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be crawled, and by which rule."""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url"])
    return judge_urls(pages, URL_RULES).select("row.page_id", "host", "path", "rule", "verdict")


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How near each document's fingerprint is to that of an edited copy and to the next document's."""
    return compare_with_edits(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                 limit: int = 4_096) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more tokens than a context holds."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                       token_count(F.col("text"), model).alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > limit)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document with its place in a training sequence of 2,048 tokens."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]), tokenizer)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of texts that share 85% of their three-word shingles."""
    return label_near_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"]), width=3, percent=85)


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat earlier passages of 20 words or more, and what is left."""
    found = remove_repeats(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def _written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, [*KINDS, "id"]))
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", F.element_at(kinds, span["kind"] + 1), span["start"], span["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in each document: matches of fixed patterns, and identifiers in their contexts."""
    found = find_personal_data(read_table(spark, data_dir, "documents", ["doc_id", "text"]))

    def number(kind: int) -> Column:
        return F.size(F.filter("known", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    counts = [number(kind) for kind in range(len(KINDS))]
    return found.select("doc_id", *counts, F.sha2(_written(F.col("known")), 256).alias("base_sha256"),
                        _written(F.sort_array(F.concat("known", "added"))).alias("spans"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, by text, by metadata and by both, and whether it is accepted."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang", "source"])
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model).select("row.doc_id", "text_score", "metadata_score", "score", "accepted")


def unshared_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document lie in passages of 200 bytes that occur twice, and what is left without them."""
    found = remove_passages(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to see where it may have leaked into the corpus."""
    return rank_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]), read_table(spark, data_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on its first 32 principal components, each scaled to variance 1."""
    found = whiten(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]))
    each = F.posexplode(F.arrays_zip("whitened", "explained"))
    return (found.select("vec_id", "n", "deviation", "identity_error", each.alias("at", "one"))
            .select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "one.whitened", "one.explained", "identity_error"))
