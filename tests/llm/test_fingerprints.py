import hashlib
import random

from plinth.llm.fingerprints import FIRST_ID, chunk_ends, chunks, compare_with_edits, containment, gear_hashes, GEAR
from tests.llm.corpora import documents, odd_texts


def test_gear_hash_is_a_rolling_sum():
    data = random.Random(1).randbytes(200)
    rolled = 0
    for at, value in enumerate(gear_hashes(data)):
        rolled = ((rolled << 1) + int(GEAR[data[at]])) % 2**32
        assert value == rolled


def test_chunks_cover_the_text_and_survive_an_insertion():
    text = " ".join(str(n * n) for n in range(3_000))
    ends = chunk_ends(text.encode())
    assert ends[-1] == len(text) and ends == sorted(set(ends))
    edited = text[:5_000] + "inserted words" + text[5_000:]
    assert containment(chunks(text), chunks(edited)) > 0.98
    assert containment(chunks(text), chunks(text[::-1])) < 0.05
    assert containment({}, {}) == 1 and containment({}, chunks(text)) == 0


def test_edits_and_next_documents_match_brute_force(spark):
    texts = odd_texts()
    rows = compare_with_edits(documents(spark, texts), rows_per_part=5).collect()
    ordered = sorted((FIRST_ID if doc_id is None else doc_id, text or "") for doc_id, text in texts)
    wanted = []
    for (doc_id, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        moved = len(text) // 4
        edited = text[:len(text) - moved] + following[:moved]
        wanted.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(),
                       containment(chunks(text), chunks(edited)), containment(chunks(text), chunks(following))))
    found = [(FIRST_ID if r.doc_id is None else r.doc_id, r.n_chars, r.edited_sha256, r.near_edited, r.near_next) for r in rows]
    assert sorted(found) == sorted(wanted)


def test_one_row_and_none(spark):
    row = compare_with_edits(documents(spark, [(5, "abcdefgh")])).collect()
    assert [r.edited_sha256 for r in row] == [hashlib.sha256(b"abcdefab").hexdigest()]
    assert compare_with_edits(documents(spark, [])).count() == 0
