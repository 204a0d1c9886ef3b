"""Find personal data: by fixed patterns, and by what stands around their matches.

Email addresses, IP addresses, card numbers and phone numbers are found by patterns. They seed a search for
identifiers that no pattern knows: the words before and after each match are lexical patterns, and each joins
all instances that it has around it, seeds and other words that look like identifiers. Scores pass over this
graph in rounds until they settle. A pattern is as good as the instances it finds, smoothed towards 0 while it has found few;
an instance is as good as its patterns together. Instances that end above a threshold are added as ``id``.

Defined cases: a null text counts as empty; repeated rows each get their spans; copies of a text do not
strengthen a pattern, since instances count once; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.llm.ids import accepts_any_id
from plinth.session import require_checkpoint_dir

KINDS = ["email", "ip", "card", "phone"]
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A number is tried from its first digit only, and as a whole: its later digits would match no better.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LEAST_LENGTH, LEAST_DIGITS = 8, 2
EDGES_PER_TASK = 2_000


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of EMAIL, looked for at each @ only."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        match = EMAIL.match(text, start) if start < at else None
        if match:
            end = match.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, place of the kind in KINDS, and end (exclusive) of each match, in order."""
    found = [(start, 0, end) for start, end in _emails(text)]
    if DIGIT.search(text):
        for match in IP.finditer(text):
            parts = [part.lstrip("0") for part in match.group().split(".")]
            if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
                found.append((match.start(), 1, match.end()))
        for match in CARD.finditer(text):
            digits = re.sub("[ -]", "", match.group())
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((match.start(), 2, match.end()))
        for match in PHONE.finditer(text):
            if 9 <= len(DIGIT.findall(match.group())) <= 15:
                found.append((match.start(), 3, match.end()))
    return sorted(found)


def instances(text: str, known: list[tuple[int, int, int]]) -> list[dict]:
    """Known spans and words that look like identifiers, with the words around them."""
    if not known and not DIGIT.search(text):
        return []
    words = [(match.start(), match.end()) for match in WORD.finditer(text)]
    starts = [start for start, _ in words]
    spans = [(start, end, True) for start, _, end in known]
    for start, end in words:
        word = text[start:end].strip(".,;:!?\"'()")
        if (len(word) >= LEAST_LENGTH and len(DIGIT.findall(word)) >= LEAST_DIGITS
                and not any(a < end and start < b for a, _, b in known)):
            start += text[start:end].index(word)
            spans.append((start, start + len(word), False))
    found = []
    for start, end, seed in spans:
        before, after = bisect_right(starts, start) - 2, bisect_left(starts, end)
        around = [text[slice(*words[i])].lower() if 0 <= i < len(words) else "" for i in (before, after)]
        found.append({"start": start, "end": end, "seed": seed, "value": text[start:end],
                      "patterns": [f"{around[0]} _", f"_ {around[1]}"]})
    return found


def _searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        known = [known_spans(text) for text in batch["text"]]
        yield pd.DataFrame({
            "id": batch["id"], "missing": batch["missing"],
            "known": [[{"start": start, "kind": kind, "end": end} for start, kind, end in spans] for spans in known],
            "instances": [instances(text, spans) for text, spans in zip(batch["text"], known)]})


def unseen_instances(found: DataFrame, tolerance: float, confidence: float, smoothing: float) -> DataFrame:
    """Values that are no known matches but stand where known ones do. ``found``: value, seed, pattern."""
    edges = found.groupBy("pattern", "value").agg(F.max("seed").alias("seed")).checkpoint()
    # Many rounds over a small graph: tasks by its size, or each round leaves a file per shuffle partition.
    tasks = edges.count() // EDGES_PER_TASK + 1
    edges = edges.coalesce(tasks)
    values = edges.groupBy("value").agg(F.max("seed").alias("seed"), F.max("seed").cast("double").alias("score")).coalesce(tasks).checkpoint()
    change = 1.0
    # Scores only ever rise and stay below 1, so this ends.
    while change > tolerance:
        patterns = (edges.join(values.select("value", "score"), "value").coalesce(tasks).groupBy("pattern")
                    .agg((F.sum("score") / (F.count(F.lit(1)) + smoothing)).alias("good")))
        # Independent patterns: an instance is wrong only if all of them are.
        wrong = F.exp(F.sum(F.log(1 - F.least("good", F.lit(0.999)))))
        values = (edges.join(patterns, "pattern").coalesce(tasks).groupBy("value")
                  .agg(F.max("seed").alias("seed"), F.when(F.max("seed"), 1.0).otherwise(1 - wrong).alias("score"))
                  .join(values.select("value", F.col("score").alias("before")), "value").coalesce(tasks).checkpoint())
        change = values.agg(F.max(F.col("score") - F.col("before"))).head()[0] or 0.0
    return values.where(~F.col("seed") & (F.col("score") >= confidence)).select("value")


@accepts_any_id()
def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tolerance: float = 1e-4,
                       confidence: float = 0.8, smoothing: float = 5.0) -> DataFrame:
    """Per document its id, ``known`` and ``added`` spans: arrays of start, kind (place in KINDS) and end."""
    require_checkpoint_dir(docs.sparkSession)
    span = "array<struct<start: int, kind: int, end: int>>"
    rows = (docs.select(F.coalesce(id_col, F.lit(0)).alias("id"), F.isnull(id_col).alias("missing"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .mapInPandas(_searched, f"id long, missing boolean, known {span}, instances array<struct<start: int, end: int, "
                                    "seed: boolean, value: string, patterns: array<string>>>")
            .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    each = rows.select("row", F.explode("instances").alias("one")).select("row", "one.*")
    graph = each.select("value", "seed", F.explode("patterns").alias("pattern"))
    unseen = unseen_instances(graph, tolerance, confidence, smoothing)
    added = (each.where(~F.col("seed")).join(unseen, "value").groupBy("row")
             .agg(F.sort_array(F.collect_list(F.struct("start", F.lit(len(KINDS)).alias("kind"), "end"))).alias("added")))
    return rows.join(added, "row", "left").select(
        F.when(~F.col("missing"), F.col("id")).alias(id_col), "known",
        F.coalesce("added", F.array().cast(span)).alias("added"))
