import random
import re
from collections import Counter
from math import floor, log

import pytest

from plinth.llm import search
from plinth.llm.search import rank_documents
from tests.llm.corpora import documents, odd_texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda letter: letter.group().lower(), term) for term in TERM.findall(text or "")]


def by_hand(texts, items, top):
    """Score every document for every item."""
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in texts]
    counts = [(doc_id, count) for doc_id, count in counts if count]
    n_docs, length = len(counts), sum(count.total() for _, count in counts)
    holding = Counter(term for _, count in counts for term in count)
    asked: dict = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    rows = []
    for item, wanted in asked.items():
        scores = []
        for doc_id, count in counts:
            m = 10 + 90 * count.total() * n_docs // length
            score = sum(floor(1000 * log((2 * n_docs + 2) / (2 * holding[term] + 1))) * (10**9 * count[term] // (1000 * count[term] + 8 * m))
                        for term in wanted & count.keys())
            scores.append((-score, doc_id is None, doc_id))
        best = sorted(score for score in scores if score[0] < 0)[:top]
        rows += [(item, rank + 1, doc_id, -score) for rank, (score, _, doc_id) in enumerate(best)]
    return sorted(rows, key=str)


@pytest.mark.parametrize(("top", "set_bytes", "bits"), [(10, 1 << 24, 31), (3, 400, 5)])
def test_best_documents_match_brute_force(spark, monkeypatch, top, set_bytes, bits):
    monkeypatch.setattr(search, "SET_BYTES", set_bytes)
    monkeypatch.setattr(search, "MASK_BITS", bits)
    rng = random.Random(top)
    texts = odd_texts()
    words = [word for _, text in texts[:8] for word in text.split()] + ["İx", "CHANGED", "a_b", "nowhere"]
    texts += [(200 + i, " ".join(rng.choices(words, k=rng.randint(1, 80)))) for i in range(300)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 12, 90])))) for i in range(25)]
    items += [(30, None), (31, ""), (32, "zzz"), (33, "one two"), (33, "one two"), (None, "same ROW")]
    found = rank_documents(documents(spark, texts).repartition(5), spark.createDataFrame(items, "item_id long, text string"), top)
    assert sorted(map(tuple, found.collect()), key=str) == by_hand(texts, items, top)


def test_no_rows_and_text_ids(spark):
    items = spark.createDataFrame([("q", "Some words")], "item_id string, text string")
    assert rank_documents(documents(spark, []), items).count() == 0
    assert rank_documents(documents(spark, [(1, "some words")]), items.limit(0)).count() == 0
    docs = spark.createDataFrame([("b", "some words"), ("a", "some words"), ("c", "other")], "doc_id string, text string")
    assert [(r.item_id, r.rank, r.doc_id) for r in rank_documents(docs, items).orderBy("rank").collect()] == [("q", 1, "a"), ("q", 2, "b")]
