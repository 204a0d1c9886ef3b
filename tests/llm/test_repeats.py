import random

import numpy as np
import pytest

from plinth.llm import repeats
from plinth.llm.repeats import LAST_ID, remove_repeats
from tests.llm.corpora import documents, odd_texts


def by_hand(texts, width):
    """Slide a window over all documents in order and remember each word sequence."""
    seen, rows = set(), []
    for doc_id, text in sorted((LAST_ID if doc_id is None else doc_id, text or "") for doc_id, text in texts):
        words = text.encode().split()
        gone = [False] * len(words)
        for start in range(len(words) - width + 1):
            window = tuple(words[start:start + width])
            if window in seen:
                gone[start:start + width] = [True] * width
            seen.add(window)
        kept = [word for word, out in zip(words, gone) if not out]
        rows.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode()))
    return sorted(rows)


def passages(seed):
    """Texts put together from few passages and runs of one word, cut at any place."""
    rng = random.Random(seed)
    parts = [[f"p{rng.randrange(9)}" for _ in range(rng.randint(5, 60))] for _ in range(12)] + [["run"] * 45, ["a", "b"] * 30]
    texts = []
    for i in range(120):
        words = [word for _ in range(rng.randint(0, 4)) for word in rng.choice(parts)[rng.randint(0, 9):]]
        texts.append((1_000 + i, " ".join(words)))
    return texts


@pytest.mark.parametrize(("width", "block"), [(20, 1 << 21), (6, 300)])
def test_removed_words_match_brute_force(spark, monkeypatch, width, block):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block)
    # Rows with the same id have no order of their own that a reader could see, so they are left out here.
    texts = [(doc_id, text) for doc_id, text in odd_texts() if doc_id not in (46, 47, None)] + passages(width)
    rows = remove_repeats(documents(spark, texts), width).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.text) for r in rows) == by_hand(texts, width)


def test_repeated_ids_and_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = remove_repeats(documents(spark, [(1, text), (1, text), (None, text), (1, "short"), (2, None)])).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed) for r in rows) == [
        ("1", 1, 0), ("1", 30, 0), ("1", 30, 30), ("2", 0, 0), ("None", 30, 30)]
    assert remove_repeats(documents(spark, [])).count() == 0


def test_symbols_do_not_depend_on_the_texts_beside_them():
    texts = [text.encode() for _, text in passages(3)]
    words, starts = repeats._joined(texts)
    names, low, high = repeats.symbols(words, 20)
    of = np.searchsorted(starts, low, "right") - 1
    for i, text in enumerate(texts):
        own = of == i
        alone = repeats.symbols(repeats._joined([text])[0], 20)
        offset = starts[i] - 1
        assert [names[own].tolist(), (low[own] - offset).tolist(), (high[own] - offset).tolist()] == [a.tolist() for a in alone]
