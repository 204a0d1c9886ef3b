"""Whiten embeddings: project them on the principal components and scale each component to variance 1.

Each task keeps an eigendecomposition of the scatter of the vectors it has seen. A batch of centred vectors changes the
scatter by few rank-one terms: the rows of its triangular factor and the difference of the means. After each term, the
new eigenvalues are the roots of a secular equation with the old ones as poles; directions that the term does not touch
stay as they are (deflation). Two tasks' results are combined in the same way: the directions of one, and the difference
of both means, are added to the other. A last pass projects all vectors on the basis found, diagonalises their covariance
there (Rayleigh-Ritz), and so brings the components to full precision.

Entries are stored as whole numbers of ``STEP``, so sums do not depend on the order of the rows.

Defined cases: vectors that are null, empty, or hold null or non-finite entries are left out, as are those whose length is
not the most frequent one (the longest of equally frequent ones); directions without variance are no components; an empty
table, or vectors that are all equal, give an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.session import require_checkpoint_dir

STEP, SHIFT = 64, 1_000_000
ROOT_STEPS = 3
SETTLED = 1e-10
FAN_IN = 32
NO_VARIANCE = 1e-12
SPECTRUM = "count long, sums array<long>, values array<double>, vectors array<double>"


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Differences of each pole (column) and each root (row) of 1 + sum(weights / (poles - x)), for rising poles."""
    count = len(poles)
    if count == 1:
        return -weights[None]
    ahead = np.append(poles[1:], poles[-1] + weights.sum())
    half = (ahead - poles) / 2
    # Measured from the nearer pole, so that small differences keep their digits.
    beyond = 1 + (1 / (poles - (poles + half)[:, None])) @ weights <= 0
    right = beyond.copy()
    right[-1] = False
    differ = poles - np.where(right, ahead, poles)[:, None]
    low, high = np.where(right, -half, 0), np.where(right, 0, half)
    if beyond[-1]:
        low[-1], high[-1] = half[-1], 2 * half[-1]
    # Each root is sought on a curve with two poles: those around it, and for the last root the last two.
    first = np.minimum(np.arange(count), count - 2)
    rows = np.arange(count)
    one, two = differ[rows, first], differ[rows, first + 1]
    before = np.arange(count) <= first[:, None]
    sign = np.where(rows < count - 1, 1.0, -1.0)
    x = (low + high) / 2
    for _ in range(ROOT_STEPS):
        terms = 1 / (differ - x[:, None])
        value = 1 + terms @ weights
        terms *= terms
        slope = terms @ weights
        terms *= before
        slope_before = terms @ weights
        left = value < 0
        low, high = np.where(left, x, low), np.where(left, high, x)
        near, far = one - x, two - x
        c = value - near * slope_before - far * (slope - slope_before)
        a, b = (near + far) * value - near * far * slope, near * far * value
        root = sign * np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            after = x + np.where(a * sign <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        after = np.where((after > low) & (after < high), after, (low + high) / 2)
        x = np.where(np.abs(value) > SETTLED, after, x)
    return differ - x[:, None]


class Spectrum:
    """Eigenvalues (rising) and eigenvectors (columns) of the scatter of some vectors, with their number and sums."""

    def __init__(self, size: int):
        self.count, self.sums = 0, np.zeros(size, np.int64)
        self.values, self.vectors = np.zeros(size), np.eye(size)

    def add(self, rows: np.ndarray) -> None:
        """Add a batch of vectors by the rows of its triangular factor: as many as there are dimensions, with the same scatter."""
        sums = rows.sum(axis=0)
        for row in np.linalg.qr(rows - sums / len(rows), mode="r"):
            self.add_direction(row)
        self._add_mean(len(rows), sums)

    def merge(self, other: Spectrum) -> None:
        """Add the vectors that another spectrum has seen."""
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.add_direction(vector * np.sqrt(value))
        self._add_mean(other.count, other.sums)

    def _add_mean(self, count: int, sums: np.ndarray) -> None:
        """Count in vectors whose scatter around their own mean is already there."""
        if self.count:
            between = self.sums / self.count - sums / count
            self.add_direction(between * np.sqrt(self.count * count / (self.count + count)))
        self.count += count
        self.sums = self.sums + sums

    def add_direction(self, direction: np.ndarray) -> None:
        """Add the outer product of a direction with itself to the scatter."""
        values, vectors = self.values, self.vectors
        parts = direction @ vectors
        least = 1e-15 * (values[-1] + parts @ parts)
        for i in np.flatnonzero(values[1:] - values[:-1] <= least):
            # Of two directions with the same value, turn one away from the new direction.
            length = np.hypot(parts[i], parts[i + 1])
            if length:
                turn = np.array([[parts[i + 1], parts[i]], [-parts[i], parts[i + 1]]]) / length
                vectors[:, i:i + 2] = vectors[:, i:i + 2] @ turn
                parts[i], parts[i + 1] = 0, length
        touched = np.flatnonzero(parts * parts > least)
        if not len(touched):
            return
        poles = values[touched]
        differ = secular_roots(poles, parts[touched] ** 2)
        # The weights that have exactly these roots keep the new directions at right angles.
        between = poles[:, None] - poles
        np.fill_diagonal(between, 1)
        weights = np.sqrt(np.abs(np.prod(differ / between, axis=0))) * np.sign(parts[touched])
        turned = weights / differ
        turned /= np.sqrt((turned * turned).sum(axis=1))[:, None]
        values[touched] = poles - np.diagonal(differ)
        vectors[:, touched] = vectors[:, touched] @ turned.T
        if len(touched) < len(values):
            order = np.argsort(values)
            self.values, self.vectors = values[order], vectors[:, order]

    def row(self) -> pd.DataFrame:
        return pd.DataFrame({"count": [self.count], "sums": [self.sums], "values": [self.values], "vectors": [self.vectors.ravel()]})

    @staticmethod
    def from_row(count: int, sums: np.ndarray, values: np.ndarray, vectors: np.ndarray) -> Spectrum:
        found = Spectrum(0)
        found.count, found.sums, found.values = count, np.array(sums), np.array(values)
        found.vectors = np.array(vectors).reshape(len(values), -1)
        return found


def _whole(vectors: pd.Series) -> np.ndarray:
    return np.floor(STEP * np.stack(vectors.to_list()).astype(np.float64)).astype(np.int64) + SHIFT


def _decompose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    found = None
    for batch in batches:
        if len(batch):
            rows = _whole(batch["vector"])
            found = found or Spectrum(rows.shape[1])
            found.add(rows)
    if found:
        yield found.row()


def _combine(rows: pd.DataFrame) -> pd.DataFrame:
    first, *others = (Spectrum.from_row(*row) for row in rows[["count", "sums", "values", "vectors"]].itertuples(index=False))
    for other in others:
        first.merge(other)
    return first.row()


def _scatter_of(project):
    """The sum of the outer products of all projected vectors, one row for each task."""
    def scatter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            if len(batch):
                rows = project(_whole(batch["vector"]))
                total = total + rows.T @ rows
        if not np.isscalar(total):
            yield pd.DataFrame({"at": np.arange(total.size), "value": total.ravel()})
    return scatter


def _summed(vectors: DataFrame, project, size: int) -> np.ndarray:
    rows = vectors.mapInPandas(_scatter_of(project), "at int, value double").groupBy("at").agg(F.sum("value"))
    total = np.zeros(size * size)
    for at, value in rows.collect():
        total[at] = value
    return total.reshape(size, size)


def fit_spectrum(vectors: DataFrame) -> Spectrum | None:
    """The eigendecomposition of the scatter of a column ``vector``, combined in groups of FAN_IN until one is left."""
    require_checkpoint_dir(vectors.sparkSession)
    rows = vectors.mapInPandas(_decompose, SPECTRUM).withColumn("number", F.monotonically_increasing_id()).checkpoint()
    left = rows.count()
    while left > 1:
        groups = (left - 1) // FAN_IN + 1
        rows = (rows.withColumn("number", F.pmod(F.xxhash64("number"), F.lit(groups))).groupBy("number")
                .applyInPandas(_combine, SPECTRUM).withColumn("number", F.monotonically_increasing_id()).checkpoint())
        left = rows.count()
    row = rows.drop("number").head()
    return Spectrum.from_row(*row) if row else None


def whiten(embeddings: DataFrame, components: int = 32, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: its id, ``n``, ``deviation``, ``whitened``, and ``explained`` and ``identity_error`` of the fit.

    ``whitened`` and ``explained`` are arrays over up to ``components`` components, by falling variance. ``deviation`` is the
    exact squared distance from the mean in steps, times n squared; null where a long cannot hold it. ``identity_error`` is the
    largest entry by which the covariance of the whitened values differs from the identity.
    """
    wrong = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = embeddings.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(
        F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & ~wrong)
    schema = (f"id {embeddings.schema[id_col].dataType.simpleString()}, n long, deviation long, whitened array<double>, "
              "explained array<double>, identity_error double")
    size = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).head()
    if size is None:
        return embeddings.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    vectors = vectors.where(F.size("vector") == size["size"])
    spectrum = fit_spectrum(vectors.select("vector"))
    count, sums, basis = spectrum.count, spectrum.sums, spectrum.vectors
    mean = sums / count

    covariance = _summed(vectors.select("vector"), lambda rows: (rows - mean) @ basis, len(sums)) / count
    values, turned = np.linalg.eigh(covariance)
    total = values.sum()
    kept = [i for i in np.argsort(-values)[:components] if values[i] > NO_VARIANCE * total]
    scaled = basis @ turned[:, kept] / np.sqrt(values[kept])

    def project(rows: np.ndarray) -> np.ndarray:
        return (rows - mean) @ scaled

    error = float(np.abs(_summed(vectors.select("vector"), project, len(kept)) / count - np.eye(len(kept))).max(initial=0))
    explained = values[kept] / total

    def whitened(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch) and len(kept):
                rows = _whole(batch["vector"])
                away = count * rows - sums
                fits = (away.astype(np.float64) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
                deviation = pd.Series((away * away).sum(axis=1), dtype="Int64").where(fits)
                yield pd.DataFrame({"id": batch["id"].to_numpy(), "n": count, "deviation": deviation, "whitened": list(project(rows)),
                                    "explained": [explained] * len(rows), "identity_error": error})

    return vectors.mapInPandas(whitened, schema).withColumnRenamed("id", id_col)
