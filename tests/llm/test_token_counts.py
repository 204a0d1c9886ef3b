import os
import random

import pytest

from plinth.llm.queries import token_counts
from plinth.llm.token_counts import count_tokens, load_model, token_count
from tests.llm.corpora import documents, odd_texts


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_spliced_chunks_count_like_the_whole_text(model_path):
    model, rng = load_model(model_path), random.Random(1)
    parts = ["a", "the", " ", "  ", "\n", "é", "😀", "▁", "ß,", "<s>", "0", "x" * 30]
    for _ in range(1_500):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 150)))
        assert count_tokens(model, text, rng.randint(1, 40), rng.randint(1, 9)) == len(model.encode(text))


def test_counts_of_odd_rows(spark, model_path):
    docs, model = documents(spark, odd_texts()), load_model(model_path)
    for text, count in docs.select("text", token_count(docs["text"], model_path, 1_000, 10)).collect():
        assert count == len(model.encode(text or ""))
    empty = documents(spark, [])
    assert empty.select(token_count(empty["text"], model_path)).collect() == []


def test_query_covers_every_document(spark, sf_dir, model_path):
    rows = token_counts(spark, sf_dir).collect()
    assert len(rows) == spark.read.parquet(f"{sf_dir}/documents.parquet").count()
    assert all(r.over_limit == (r.n_tokens > 4_096) for r in rows)
