import random
import string

import numpy as np
import pytest

from plinth.llm import near_dedup, shingles
from plinth.llm.near_dedup import LAST_ID, drop_near_duplicates, label_near_duplicates
from tests.llm.corpora import documents, odd_texts

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def by_hand(texts, width, percent):
    """Compare all pairs of full sets and follow the links."""
    sets, ids = [], []
    for doc_id, text in texts:
        words = (text or "").translate(LOWER).encode().split()
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
        ids.append(LAST_ID if doc_id is None else doc_id)
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and sets[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return sorted((ids[i], len(sets[i]), min(ids[j] for j in range(len(ids)) if group[j] == group[i])) for i in range(len(ids)))


def family(seed):
    """Copies of two texts with a growing number of changed words, so links run over chains."""
    rng, texts = random.Random(seed), []
    for start in (100, 200):
        words = [f"w{rng.randrange(5_000)}" for _ in range(150)]
        for i in range(40):
            copy = list(words)
            for _ in range(i // 4):
                copy[rng.randrange(len(copy))] = f"c{rng.randrange(5_000)}"
            texts.append((start + i, " ".join(copy)))
    return texts


@pytest.mark.parametrize(("width", "percent", "block"), [(3, 85, 2_000), (5, 80, 7)])
def test_components_match_brute_force(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", block)
    texts = odd_texts() + family(1)
    rows = label_near_duplicates(documents(spark, texts), width, percent).collect()
    found = sorted((LAST_ID if r.doc_id is None else r.doc_id, r.n_shingles, LAST_ID if r.component_id is None else r.component_id) for r in rows)
    assert found == by_hand(texts, width, percent)
    assert all(r.doc_id == r.component_id for r in rows if r.kept)


def test_one_row_of_each_component_stays(spark):
    # Component ids tell groups apart only where ids are unique.
    texts = [(doc_id, text) for doc_id, text in odd_texts() if doc_id != 47]
    docs = documents(spark, texts)
    kept = drop_near_duplicates(docs)
    assert kept.schema == docs.schema
    rows = by_hand(texts, 5, 80)
    wordless = sum(size == 0 for _, size, _ in rows)
    assert kept.count() == wordless + len({component for _, size, component in rows if size})
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_word_hashes_do_not_depend_on_blocks_or_neighbours(monkeypatch):
    data = " ".join(odd_texts()[0][1] for _ in range(30)).encode()
    whole = shingles.word_hashes(data)
    assert len(whole) == len(data.split())
    assert np.array_equal(whole[3:4], shingles.word_hashes(data.split()[3]))
    for block in (64, 4):
        monkeypatch.setattr(shingles, "BLOCK", block)
        assert np.array_equal(shingles.word_hashes(data), whole)
