import pytest
from pyspark.sql import functions as F

from plinth.llm.mixing import mix_sources, plan_mix
from tests.llm.corpora import documents, odd_texts


def targets_by_hand(sizes, weights=(5, 2, 1), most=3):
    """Share all words by weight; hold sources at their limits and share the excess until none is above."""
    order = sorted(sizes, key=lambda source: (source is None, source or ""))
    weight = {source: weights[i % len(weights)] for i, source in enumerate(order)}
    held = {}
    while True:
        free = [s for s in order if s not in held]
        left = sum(sizes.values()) - sum(held.values())
        shares = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = {s: most * sizes[s] for s in free if shares[s] > most * sizes[s]}
        if not above:
            return held | shares
        held |= above


def test_targets_and_budgets(spark):
    texts = [(i, "word " * (1 + i * 7 % 40)) for i in range(400)]
    sources = [["a", "b", "c", None, "tiny", "e"][i % 6] if i % 24 != 4 else "rare" for i in range(400)]
    sources = ["tiny" if s == "tiny" and i % 40 == 4 else ("b" if s == "tiny" else s) for i, s in enumerate(sources)]
    plan = plan_mix(documents(spark, texts, sources)).select("row.source", "row.doc_id", "size", "source_size", "target", "copies").collect()
    sizes = {}
    for row in plan:
        sizes[row.source] = sizes.get(row.source, 0) + row["size"]
    wanted = targets_by_hand(sizes)
    for source, size in sizes.items():
        rows = [r for r in plan if r.source == source]
        taken = sum(r["size"] * r.copies for r in rows)
        assert {r.source_size for r in rows} == {size}
        assert rows[0].target == pytest.approx(wanted[source])
        # The closing document leaves at most half its size missing or over.
        assert abs(taken - wanted[source]) <= max(r["size"] for r in rows) / 2
        # Whole passes come first: copies differ by one at most.
        assert max(r.copies for r in rows) - min(r.copies for r in rows) <= 1
        assert max(r.copies for r in rows) <= 3
    again = plan_mix(documents(spark, texts, sources).repartition(5)).select("row.doc_id", "copies").collect()
    assert sorted((r.doc_id, r.copies) for r in plan) == sorted(map(tuple, again))


def test_odd_rows_and_columns(spark):
    docs = documents(spark, odd_texts(), [("x", None, "y")[i % 3] for i in range(len(odd_texts()))])
    mixed = mix_sources(docs)
    assert mixed.schema == docs.schema
    plan = plan_mix(docs)
    assert mixed.count() == plan.agg(F.sum("copies")).head()[0]
    assert plan.where("row.text IS NULL AND size <> 0").count() == 0


def test_empty_and_wordless_tables(spark):
    assert mix_sources(documents(spark, [])).count() == 0
    assert [r.target for r in plan_mix(documents(spark, [(1, " "), (2, None)])).collect()] == [0.0, 0.0]
