import random
from collections import Counter

import pytest

from plinth.llm import passages
from plinth.llm.passages import merge_runs, remove_passages, shared_prefix
from tests.llm.corpora import documents, odd_texts


def by_hand(texts, width):
    """Count every string of ``width`` bytes and drop those that occur twice."""
    data = [(text or "").encode() for _, text in texts]
    seen = Counter(text[i:i + width] for text in data for i in range(len(text) - width + 1))
    rows = []
    for (doc_id, _), text in zip(texts, data):
        gone = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if seen[text[i:i + width]] > 1:
                gone[i:i + width] = b"\1" * width
        kept = bytes(byte for byte, out in zip(text, gone) if not out)
        rows.append((str(doc_id), len(text), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), kept))
    return sorted(rows)


def cuttings(seed, width):
    """Texts cut from few sources at any byte, so that repeats overlap and have several partners."""
    rng = random.Random(seed)
    sources = ["".join(rng.choice("abc dé") for _ in range(5 * width)) for _ in range(6)] + ["x" * 3 * width, "ab" * 2 * width]
    texts = []
    for i in range(90):
        parts = []
        for _ in range(rng.randint(0, 4)):
            source, start = rng.choice(sources), rng.randrange(2 * width)
            parts.append(source[start:start + rng.randint(width // 2, 2 * width)])
        texts.append((1_000 + i, "".join(parts)))
    return texts


@pytest.mark.parametrize(("width", "common", "piece"), [(200, 10_000, 1 << 18), (40, 3, 1 << 18), (24, 10_000, 100)])
def test_removed_bytes_match_brute_force(spark, monkeypatch, width, common, piece):
    monkeypatch.setattr(passages, "COMMON", common)
    monkeypatch.setattr(passages, "BLOCK_BYTES", 5_000)
    monkeypatch.setattr(passages, "RUN_BYTES", 50_000)
    monkeypatch.setattr(passages, "PIECE_BYTES", piece)
    texts = odd_texts() + cuttings(width, width)
    rows = remove_passages(documents(spark, texts), width).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows) == by_hand(texts, width)


def test_no_rows_and_text_ids(spark):
    assert remove_passages(documents(spark, [])).count() == 0
    text = "".join(map(chr, range(48, 348)))
    rows = remove_passages(spark.createDataFrame([("a", text), ("b", "x" + text)], "doc_id string, text string")).collect()
    assert sorted((r.doc_id, bytes(r.kept)) for r in rows) == [("a", b""), ("b", b"x")]


@pytest.mark.parametrize("runs", [1, 2, 5, 8])
def test_merged_runs_are_sorted_with_their_shared_lengths(runs):
    rng = random.Random(runs)
    strings = [sorted(bytes(rng.choices(b"\0ab", k=rng.randint(0, 9))) for _ in range(rng.randint(0, 40))) for _ in range(runs)]
    coded = [iter([(shared_prefix(a, b), b) for a, b in zip([b"", *run], run)]) for run in strings]
    heads = [iter(run) for run in strings]
    merged = [(next(heads[run]), known) for run, known in merge_runs(coded)]
    assert [text for text, _ in merged] == sorted(text for run in strings for text in run)
    assert all(known == shared_prefix(a, b) for (a, _), (b, known) in zip(merged, merged[1:]))
