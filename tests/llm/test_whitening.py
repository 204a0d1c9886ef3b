import numpy as np
import pytest

from plinth.llm import whitening
from plinth.llm.whitening import Spectrum, whiten

SCHEMA = "vec_id long, embedding array<float>, id string, vector string"


def table(spark, vectors):
    return spark.createDataFrame([(i, vector, "id", "vector") for i, vector in enumerate(vectors)], SCHEMA)


def test_matches_a_direct_solution(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    rng = np.random.default_rng(1)
    rows = (rng.normal(size=(400, 12)) * np.geomspace(3, 0.1, 12) @ np.linalg.qr(rng.normal(size=(12, 12)))[0] + 5).astype(np.float32)
    vectors = [*rows.tolist(), *[rows[0].tolist()] * 200]
    odd = [None, [], [None] * 12, [float("nan")] * 12, [1.0] * 11 + [float("inf")], [1.0] * 3]
    found = sorted(whiten(table(spark, vectors + odd).repartition(7), components=5).collect(), key=lambda row: row.vec_id)
    assert [row.vec_id for row in found] == list(range(600))
    x = np.floor(64 * np.array(vectors)).astype(np.int64) + 1_000_000
    n = len(x)
    assert [row.deviation for row in found] == [int(((n * row.astype(object) - x.sum(axis=0)) ** 2).sum()) for row in x]
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ directions[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    got = np.array([row.whitened for row in found])
    got *= np.sign((got * expected).sum(axis=0))
    assert np.abs(got - expected).max() < 1e-8
    assert np.allclose(found[0].explained, values[::-1][:5] / values.sum(), rtol=1e-9)
    assert {row.n for row in found} == {n} and found[0].identity_error < 1e-9


def test_rank_one_terms_give_the_spectrum():
    rng = np.random.default_rng(2)
    rows = rng.integers(0, 40, (500, 9)) * np.arange(9)
    one, two = Spectrum(9), Spectrum(9)
    for start in range(0, 500, 50):
        (one if start < 200 else two).add(rows[start:start + 50])
    one.merge(two)
    centred = rows - rows.mean(axis=0)
    assert np.allclose(one.values, np.linalg.eigvalsh(centred.T @ centred), rtol=1e-3, atol=1e-6)
    assert np.allclose(one.vectors.T @ one.vectors, np.eye(9), atol=1e-10)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5])
def test_nothing_to_whiten(spark, vectors):
    assert whiten(table(spark, vectors)).count() == 0


def test_directions_without_variance_are_no_components(spark):
    rows = whiten(table(spark, [[float(i), 1.0, -float(i)] for i in range(50)])).collect()
    assert len(rows) == 50 and all(len(row.whitened) == 1 for row in rows)
