"""Quality classifier trained by co-training on two views of a document.

One classifier sees the text's content: how often each byte occurs, how words repeat, and its words that speak most
for a bad document, so that a few toxic words in a long text count. The other sees the page's metadata: language,
source, length and layout. Both start from the labelled documents. In each round, each labels all unlabelled documents
that it is sure about, and those pseudo-labels join the other's training set. Held-out labelled documents then
calibrate both views together into one probability, which scores every document.

The first fit and the calibration use at most ``most_labelled`` labelled documents, the first in the order of a hash of
their ids; further ones count as unlabelled. The rounds cover every document: Spark sums what all of them add to a step
of Newton's method, and only these sums reach the driver. All unlabelled documents together weigh at most as much as
the labelled ones, so the model does not drift from the labels as the corpus grows.

Defined cases: a toxic document is a bad one, whatever its quality label, and one without a toxic label is not
toxic; a null text counts as empty, other nulls as a value of their own; a document with several labels
counts by their mean, null labels do not count; a document with a null id is unlabelled; with fewer than
``LEAST_LABELS`` labels of either class no model is fitted, scores are null and every document is accepted; an empty
table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import xxhash
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plinth.session import require_checkpoint_dir

LEAST_LABELS = 20
CATEGORY_SLOTS = 64
WORD_SLOTS = 1 << 16
STRONGEST = 3
# Sums go from tasks to the driver in lines of this many numbers.
LINE = 1_024
LETTERS = re.compile(r"[^\W\d_]+")
VIEW_COLUMNS = ["text", "lang", "source"]


def text_view(text: str) -> np.ndarray:
    """Square roots of the byte shares, and how far words repeat."""
    data = text.encode()
    words = data.split()
    shares = np.sqrt(np.bincount(np.frombuffer(data, np.uint8), minlength=256) / max(1, len(data)))
    repeats = sum(map(eq, words, words[1:])) / max(1, len(words))
    # Long texts use fewer words per word of text; the logarithms take that out.
    variety = np.log1p(len(set(words))) / np.log1p(max(1, len(words)))
    # One text without spaces must not outweigh all others.
    return np.array([*shares, repeats, variety, min(100, len(data) / max(1, len(words))) / 10], np.float32)


def word_slots(text: str) -> np.ndarray:
    """Hashed slots of the different words of a text, regardless of case."""
    return np.array([xxhash.xxh32_intdigest(word) % WORD_SLOTS for word in set(LETTERS.findall(text.lower()))], np.int32)


def word_evidence(bad: np.ndarray, good: np.ndarray, n_bad: float, n_good: float) -> np.ndarray:
    """How surely words are more frequent in bad documents, in standard errors of the difference of their shares."""
    share = (bad + good + 1) / (n_bad + n_good + 2)
    return (bad / n_bad - good / n_good) / np.sqrt(share * (1 - share) * (1 / n_bad + 1 / n_good))


def strongest(evidence: np.ndarray) -> np.ndarray:
    """The largest values, at least 0 each, in descending order."""
    return np.sort(np.append(evidence, np.zeros(STRONGEST)))[:-STRONGEST - 1:-1] / 3


def metadata_view(text: str, lang: str | None, source: str | None) -> np.ndarray:
    """Language and source in hashed slots, with length and layout of the page."""
    slots = np.zeros(CATEGORY_SLOTS, np.float32)
    for name, value in (("lang", lang), ("source", source)):
        slots[xxhash.xxh32_intdigest(f"{name}={value}") % CATEGORY_SLOTS] = 1
    lines = text.count("\n") + 1
    return np.array([*slots, np.log1p(len(text)) / 10, np.log1p(lines) / 5, np.log1p(len(text) / lines) / 10], np.float32)


def newton_sums(rows: np.ndarray, labels: np.ndarray, amounts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """What rows add to a step of Newton's method for a logistic regression: the curvature, and the slope as last column."""
    rows = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)]).astype(np.float64)
    p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
    return np.column_stack([(rows * (amounts * p * (1 - p))[:, None]).T @ rows, rows.T @ (amounts * (p - labels))])


def newton_step(weights: np.ndarray, sums: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """The change of the weights; the last one is the intercept, which has no penalty to speak of."""
    ridge = np.full(len(weights), penalty)
    ridge[-1] = 1e-6
    return -np.linalg.solve(sums[:, :-1] + np.diag(ridge), sums[:, -1] + ridge * weights)


def fit_logistic(rows: np.ndarray, labels: np.ndarray, penalty: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, by Newton's method."""
    weights = np.zeros(rows.shape[1] + 1)
    for _ in range(steps):
        step = newton_step(weights, newton_sums(rows, labels, np.ones(len(rows)), weights), penalty)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def margin(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.clip(rows @ weights[:-1] + weights[-1], -30, 30)


def word_counts(slots: np.ndarray, labels: np.ndarray, amounts: np.ndarray) -> np.ndarray:
    """For bad and for good documents: how many have each word slot, and how many there are."""
    sizes = [len(of) for of in slots]
    words = np.concatenate([*slots, np.empty(0, np.int32)]).astype(np.int64)
    return np.stack([np.append(np.bincount(words, np.repeat(amounts * (labels == label), sizes), WORD_SLOTS),
                               amounts[labels == label].sum()) for label in (0, 1)])


def evidence_of_others(slots: np.ndarray, labels: np.ndarray, amounts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each document's strongest evidence by the labels of all others: through its own, every rare word would seem to tell."""
    (bad, good), (n_bad, n_good) = counts[:, :-1], counts[:, -1]
    return np.reshape([strongest(word_evidence(bad[of] - own * (1 - label), good[of] - own * label,
                                               n_bad - own * (1 - label), n_good - own * label))
                       for of, label, own in zip(slots, labels, amounts)], (-1, STRONGEST))


def text_margin(rows: np.ndarray, slots: np.ndarray, words: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return margin(np.hstack([rows, np.reshape([strongest(words[of]) for of in slots], (-1, STRONGEST))]), weights)


@dataclass
class QualityModel:
    words: np.ndarray
    text: np.ndarray
    metadata: np.ndarray
    combined: np.ndarray

    def score(self, text_rows: np.ndarray, slots: np.ndarray, metadata_rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probabilities of good quality: by text, by metadata, and by both."""
        views = np.stack([text_margin(text_rows, slots, self.words, self.text), margin(metadata_rows, self.metadata)], axis=1)
        p = 1 / (1 + np.exp(-np.column_stack([views, margin(views, self.combined)])))
        return p[:, 0], p[:, 1], p[:, 2]


def _view_rows(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (np.stack([text_view(text) for text in batch["text"]]), batch["text"].map(word_slots).to_numpy(),
            np.stack([metadata_view(*row) for row in zip(*(batch[column] for column in VIEW_COLUMNS))]))


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Both views of each document in compact form, since every round reads them."""
    for batch in batches:
        if len(batch):
            text, words, metadata = _view_rows(batch)
            yield pd.DataFrame({"label": batch["label"], "held": batch["held"],
                                "text": [row.tobytes() for row in text.astype(np.float16)],
                                "words": [of.astype(np.uint16).tobytes() for of in words],
                                "metadata": [row.tobytes() for row in metadata.astype(np.float16)]})


def _unpacked(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text rows, word slots, metadata rows, and labels (not a number for unlabelled documents)."""
    text, metadata = (np.frombuffer(b"".join(batch[name]), np.float16).reshape(len(batch), -1).astype(np.float32)
                      for name in ("text", "metadata"))
    slots = np.empty(len(batch), object)
    slots[:] = [np.frombuffer(of, np.uint16) for of in batch["words"]]
    return text, slots, metadata, batch["label"].to_numpy(np.float64)


def _summed(views: DataFrame, part: Callable[..., np.ndarray]) -> np.ndarray:
    """The sum over all documents of what ``part`` gives for a batch of them: always an array of the same length."""
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                found = part(*_unpacked(batch))
                total = found if total is None else total + found
        if total is not None:
            lines = np.pad(total, (0, -len(total) % LINE)).reshape(-1, LINE)
            yield pd.DataFrame({"line": np.arange(len(lines)), "numbers": list(lines)})

    lines = (views.mapInPandas(sums, "line int, numbers array<double>").groupBy("line")
             .agg(Summarizer.sum(array_to_vector("numbers")).alias("total")).collect())
    return np.concatenate([line["total"].toArray() for line in sorted(lines, key=lambda line: line["line"])])


def _taught(labels: np.ndarray, margins: np.ndarray, sure: float, share: float) -> tuple[np.ndarray, np.ndarray]:
    """Labels for one view, by the other's margins where none is given, and how much each counts."""
    guesses = 1 / (1 + np.exp(-margins))
    given = ~np.isnan(labels)
    return (np.where(given, labels, guesses >= 0.5),
            np.where(given, 1.0, share * (np.abs(guesses - 0.5) >= sure - 0.5)))


def _first_fit(known: pd.DataFrame) -> pd.DataFrame:
    """Both views' weights by the labelled documents alone."""
    text, slots, metadata, labels = _unpacked(known)
    one = np.ones(len(labels))
    counts = word_counts(slots, labels, one)
    rows = np.hstack([text, evidence_of_others(slots, labels, one, counts)])
    return pd.DataFrame({"words": [word_evidence(*counts[:, :-1], *counts[:, -1])], "text": [fit_logistic(rows, labels)],
                         "metadata": [fit_logistic(metadata, labels)]})


def co_train(views: DataFrame, share: float, rounds: int, sure: float) -> QualityModel:
    """``views``: label, held, and both views of every document. An unlabelled one counts ``share`` of a labelled one."""
    known = views.where("label IS NOT NULL AND NOT held")
    # The labelled sample is bounded, so one task can fit it; only the weights reach the driver.
    words, text, metadata = map(np.array, known.groupBy().applyInPandas(
        _first_fit, "words array<double>, text array<double>, metadata array<double>").head())
    taking_part = views.where("NOT held")
    for _ in range(rounds):
        def counted(_, slots, metadata_rows, labels, by=metadata):
            return word_counts(slots, *_taught(labels, margin(metadata_rows, by), sure, share)).ravel()

        counts = _summed(taking_part, counted)[:2 * (WORD_SLOTS + 1)].reshape(2, -1)

        def stepped(text_rows, slots, metadata_rows, labels, words=words, text=text, metadata=metadata, counts=counts):
            for_text = _taught(labels, margin(metadata_rows, metadata), sure, share)
            for_metadata = _taught(labels, text_margin(text_rows, slots, words, text), sure, share)
            rows = np.hstack([text_rows, evidence_of_others(slots, *for_text, counts)])
            return np.concatenate([newton_sums(rows, *for_text, text).ravel(),
                                   newton_sums(metadata_rows, *for_metadata, metadata).ravel()])

        sums = _summed(taking_part, stepped)
        cut = len(text) * (len(text) + 1)
        words = word_evidence(*counts[:, :-1], *counts[:, -1])
        text = text + newton_step(text, sums[:cut].reshape(len(text), -1))
        metadata = metadata + newton_step(metadata, sums[cut:cut + len(metadata) * (len(metadata) + 1)].reshape(len(metadata), -1))

    def margins(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                text_rows, slots, metadata_rows, labels = _unpacked(batch)
                yield pd.DataFrame({"text": text_margin(text_rows, slots, words, text),
                                    "metadata": margin(metadata_rows, metadata), "label": labels})

    held = views.where("held").mapInPandas(margins, "text double, metadata double, label double").toPandas()
    return QualityModel(words, text, metadata, fit_logistic(held[["text", "metadata"]].to_numpy(), held["label"].to_numpy(), penalty=0.1))


def fit_quality(docs: DataFrame, labels: DataFrame, most_labelled: int = 8_000, rounds: int = 3, sure: float = 0.98,
                id_col: str = "doc_id", label_col: str = "quality", toxic_col: str = "toxic") -> QualityModel | None:
    """Fit on all documents. ``docs`` has the id and VIEW_COLUMNS, ``labels`` the id, a label of 0 or 1, and
    may have a second one that is 1 for toxic documents."""
    require_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce("text", F.lit("")).alias("text"), "lang", "source")
    good = F.col(label_col)
    if toxic_col in labels.columns:
        good = F.when(F.col(toxic_col) == 1, 0).otherwise(good)
    given = labels.groupBy(F.col(id_col).alias("id")).agg((F.avg(good) >= 0.5).cast("double").alias("label")).where("label IS NOT NULL")
    order = [F.xxhash64("id"), F.col("id")]
    # Every fourth labelled document of either class is held out for the calibration.
    fourth = F.row_number().over(Window.partitionBy("label").orderBy(*order)) % 4 == 0
    known = (given.join(rows.select("id"), "id", "left_semi").orderBy(*order).limit(most_labelled)
             .withColumn("held", fourth).checkpoint())
    of_class = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    if min(of_class.get(0.0, 0), of_class.get(1.0, 0)) < LEAST_LABELS:
        return None
    views = (rows.join(F.broadcast(known), "id", "left").withColumn("held", F.coalesce("held", F.lit(False)))
             .mapInPandas(_packed, "label double, held boolean, text binary, words binary, metadata binary").checkpoint())
    n_labelled, n_all = views.agg(F.count("label"), F.count(F.lit(1))).head()
    return co_train(views, min(1.0, n_labelled / max(1, n_all - n_labelled)), rounds, sure)


def score_quality(docs: DataFrame, model: QualityModel | None, threshold: float = 0.5) -> DataFrame:
    """The input rows as struct ``row`` with ``text_score``, ``metadata_score``, ``score`` and ``accepted``."""
    rows = docs.select(F.struct("*").alias("row"))
    names = ["text_score", "metadata_score", "score"]
    if model is None:
        return rows.select("row", *[F.lit(None).cast("double").alias(name) for name in names], F.lit(True).alias("accepted"))

    @F.pandas_udf("text_score double, metadata_score double, score double")
    def scored(text: pd.Series, lang: pd.Series, source: pd.Series) -> pd.DataFrame:
        batch = pd.DataFrame({"text": text, "lang": lang, "source": source})
        return pd.DataFrame(dict(zip(names, model.score(*_view_rows(batch)))) if len(batch) else {name: [] for name in names})

    scores = scored(F.coalesce(F.col("row.text"), F.lit("")), "row.lang", "row.source")
    return rows.withColumn("scores", scores).select("row", "scores.*", (F.col("scores.score") >= threshold).alias("accepted"))
