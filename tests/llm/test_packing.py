import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from plinth.llm.packing import WordEncoder, best_fit, complete_bins, fewest_possible, pack_documents
from tests.llm.corpora import documents, odd_texts


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fewest_bins(lengths, size):
    """Try every placement."""
    best = len(lengths)

    def place(at, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if at == len(lengths):
            best = len(rooms)
            return
        for i, room in enumerate(rooms):
            if room >= lengths[at]:
                place(at + 1, [*rooms[:i], room - lengths[at], *rooms[i + 1:]])
        place(at + 1, [*rooms, size - lengths[at]])

    place(0, [])
    return best


def test_bin_completion_is_optimal_on_small_cases_and_beats_best_fit():
    rng, better = random.Random(5), 0
    for _ in range(400):
        lengths = [rng.randint(1, 20) for _ in range(rng.randint(0, 9))]
        bins = complete_bins(lengths, 20, most_steps=100_000)
        assert sorted(length for one in bins for length in one) == sorted(lengths)
        assert all(sum(one) <= 20 for one in bins)
        fewest = fewest_bins(lengths, 20)
        assert len(bins) == fewest and (not lengths or fewest_possible(lengths, 20) <= fewest)
        better += len(bins) < len(best_fit(lengths, 20))
    assert better


def test_word_lookup_gives_the_tokenizers_ids(tokenizer_path):
    encoder, rng = WordEncoder(tokenizer_path, most_words=50), random.Random(2)
    parts = ["a", "B", "the", " ", "  ", "\n", "é", "É", "é", "J̌", "😀", "ß,", ".", "!", ",.", "<|endoftext|>",
             "<|ENDOFTEXT|>", "0", "12", "'s", "'", "don't", "_", "İ", "ΑΣ", "\x1c", "\x85"]
    for _ in range(3_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == ids, text


def test_pieces_hold_all_tokens_without_gaps(spark, tokenizer_path):
    texts, size = odd_texts(), 256
    rows = pack_documents(documents(spark, texts), tokenizer_path, size).collect()
    tokenizer, wanted = Tokenizer.from_file(tokenizer_path), []
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), size)):
            part = np.array(ids[start:start + size], "<u4")
            wanted.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
    assert sorted([(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows], key=str) == sorted(wanted, key=str)
    sequences = {}
    for row in sorted(rows, key=lambda r: r.offset):
        assert row.offset == sequences.get(row.sequence_id, 0)
        sequences[row.sequence_id] = row.offset + row.length
    assert max(sequences.values()) <= size
    assert len(sequences) == fewest_possible([r.length for r in rows], size)
    assert pack_documents(documents(spark, []), tokenizer_path).count() == 0
