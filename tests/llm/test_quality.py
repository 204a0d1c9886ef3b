import random

from plinth.llm.quality import fit_quality, score_quality
from plinth.llm.queries import quality_scores
from tests.llm.corpora import documents, odd_texts


def test_held_out_documents_are_told_apart(spark, sf_dir):
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_quality(docs, labels.where("doc_id % 3 <> 0"))
    held = score_quality(docs, model).select("row.doc_id", "accepted").join(labels.where("doc_id % 3 = 0"), "doc_id").collect()
    good, bad = ([r.accepted for r in held if (r.quality == 1 and r.toxic != 1) == wanted] for wanted in (True, False))
    assert sum(good) / len(good) >= 0.97
    assert sum(bad) / len(bad) <= 0.3


def test_unlabelled_documents_teach_the_views(spark):
    # Made-up junk: every word carries marks.
    rng = random.Random(1)
    texts = [(i, " ".join(rng.choice(["ta", "ri", "mo"]) + ("" if i % 2 else "##") for _ in range(40))) for i in range(400)]
    docs = documents(spark, texts, ["good.example" if i % 2 else "junk.example" for i in range(400)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)] + [(3, None), (None, 1)], "doc_id long, quality int")
    rows = score_quality(docs, fit_quality(docs, labels)).select("row.doc_id", "accepted", "metadata_score").collect()
    assert all(r.accepted == bool(r.doc_id % 2) for r in rows)
    assert all((r.metadata_score > 0.5) == bool(r.doc_id % 2) for r in rows)


def test_single_toxic_words_are_caught(spark):
    # Made-up texts: every fourth has one of two made-up insults among 150 words, and all have good quality.
    rng = random.Random(2)
    words = [a + b + c for a in ("ta", "ri", "mo") for b in ("ne", "lo", "su") for c in ("", "ka", "vi")]
    texts = []
    for i in range(600):
        text = [rng.choice(words) for _ in range(150)]
        if i % 4 == 0:
            text[rng.randrange(150)] = rng.choice(["Tarine,", "sumolo"])
        texts.append((i, " ".join(text)))
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)], "doc_id long, quality int, toxic int")
    rows = score_quality(docs, fit_quality(docs, labels)).where("row.doc_id >= 400").select("row.doc_id", "accepted").collect()
    assert all(r.accepted == (r.doc_id % 4 != 0) for r in rows)


def test_without_labels_everything_is_accepted(spark):
    docs = documents(spark, odd_texts())
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert fit_quality(docs, none) is None
    rows = score_quality(docs, None)
    assert rows.where("accepted AND score IS NULL").count() == docs.count()
    assert rows.select("row.*").schema == docs.schema


def test_odd_rows_get_scores(spark, sf_dir):
    scores = quality_scores(spark, sf_dir)
    assert scores.where("score IS NULL OR score NOT BETWEEN 0 AND 1").count() == 0
    model = fit_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    docs = documents(spark, odd_texts(), [None] * len(odd_texts()))
    assert score_quality(docs, model).where("score IS NULL").count() == 0
    assert score_quality(documents(spark, []), model).count() == 0
