"""Documents with text ids get the same results as with whole numbers in the same order."""

import os

import pytest
from pyspark.sql import functions as F

from plinth.llm.exact_dedup import drop_exact_duplicates, label_exact_duplicates
from plinth.llm.fingerprints import compare_with_edits
from plinth.llm.mixing import mix_sources
from plinth.llm.near_dedup import drop_near_duplicates, label_near_duplicates
from plinth.llm.packing import pack_documents
from plinth.llm.passages import remove_passages
from plinth.llm.personal_data import find_personal_data
from plinth.llm.quality import fit_quality, score_quality
from plinth.llm.repeats import remove_repeats
from tests.llm.corpora import documents, odd_texts

OPERATORS = [label_exact_duplicates, drop_exact_duplicates, label_near_duplicates, drop_near_duplicates, compare_with_edits,
             remove_repeats, remove_passages, find_personal_data]
ID_COLUMNS = ["doc_id", "component_id", "keep_id"]


def with_text_ids(rows):
    """Ids like doc-0042, which sort like the numbers."""
    return rows.withColumns({name: F.when(F.col(name).isNotNull(), F.format_string("doc-%04d", name))
                             for name in ID_COLUMNS if name in rows.columns})


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, odd_texts()).where("doc_id IS NULL OR doc_id <> 46")


@pytest.mark.parametrize("operator", OPERATORS, ids=lambda operator: operator.__name__)
def test_text_ids_change_nothing_else(docs, operator):
    expected, found = with_text_ids(operator(docs)), operator(with_text_ids(docs))
    assert found.columns == expected.columns
    assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect()))


def test_packing_and_mixing_take_text_ids(docs):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    expected, found = with_text_ids(pack_documents(docs, tokenizer)), pack_documents(with_text_ids(docs), tokenizer)
    assert sorted(map(repr, found.select(columns).collect())) == sorted(map(repr, expected.select(columns).collect()))
    assert mix_sources(with_text_ids(docs)).columns == docs.columns


def test_quality_takes_text_ids(spark):
    # Made-up junk: every word carries marks.
    docs = with_text_ids(documents(spark, [(i, "ta ri mo" if i % 2 else "ta## ri## mo##") for i in range(200)]))
    labels = with_text_ids(spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int"))
    accepted = score_quality(docs, fit_quality(docs, labels)).where("accepted").select("row.doc_id").collect()
    assert {row.doc_id for row in accepted} == {f"doc-{i:04d}" for i in range(1, 200, 2)}
