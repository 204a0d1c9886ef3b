import hashlib
import string

import pytest

from plinth.llm.exact_dedup import drop_exact_duplicates, label_exact_duplicates
from plinth.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from tests.llm.corpora import documents, odd_texts
from tests.oracle import assert_matches_sql

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def by_hand(texts, largest):
    groups = {}
    for doc_id, text in texts:
        groups.setdefault((text or "").translate(LOWER), []).append(doc_id)
    rows = []
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        keep = (max(known) if largest else min(known)) if known else None
        rows += [(doc_id, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for doc_id in ids]
    return sorted(rows, key=str)


@pytest.mark.parametrize("keep", ["smallest", "largest"])
@pytest.mark.parametrize("part_rows", [2, 1_000])
def test_groups_match_brute_force_also_when_hot_texts_are_split(spark, keep, part_rows):
    texts = odd_texts()
    rows = label_exact_duplicates(documents(spark, texts), keep=keep, part_rows=part_rows).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows), key=str) == by_hand(texts, keep == "largest")
    assert sum(r.kept for r in rows) == len({r.text_sha256 for r in rows})
    assert all(r.doc_id == r.keep_id for r in rows if r.kept)


@pytest.mark.parametrize("part_rows", [2, 1_000])
def test_one_row_of_each_group_stays_with_all_columns(spark, part_rows):
    docs = documents(spark, odd_texts())
    kept = drop_exact_duplicates(docs, part_rows=part_rows)
    assert kept.schema == docs.schema
    texts = [(r.text or "").translate(LOWER) for r in kept.collect()]
    assert sorted(texts) == sorted({(text or "").translate(LOWER) for _, text in odd_texts()})


def test_empty_table(spark):
    empty = documents(spark, [])
    assert label_exact_duplicates(empty).count() == 0
    assert drop_exact_duplicates(empty).count() == 0


def test_query_matches_sql(spark, sf_dir):
    assert_matches_sql(exact_duplicates(spark, sf_dir), EXACT_DUPLICATES_SQL, sf_dir)
