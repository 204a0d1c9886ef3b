"""Small made-up corpora for the tests of the corpus operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

# Column names that operators may use themselves; the rows must come through untouched.
CLASHING = ["row", "id", "count", "size", "part", "copies", "label", "class"]
SCHEMA = ", ".join(["doc_id long, text string, lang string, source string, n_chars long",
                    *[f"`{name}` string" for name in CLASHING]])


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None]], sources: list[str | None] | None = None) -> DataFrame:
    rows = [(doc_id, text, "en", sources[i] if sources else "web", len(text or ""), *CLASHING)
            for i, (doc_id, text) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts(seed: int = 0) -> list[tuple[int | None, str | None]]:
    """Nulls, blanks, repeated rows and ids, copies that differ in case, near copies, and one long text."""
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in ("ta", "ri", "Mo", "ké", "su") for b in ("ne", "lo", "x,", "da.", "")]

    def sentence(n: int) -> str:
        return " ".join(rng.choice(words) for _ in range(n))

    base = [sentence(60) for _ in range(4)]
    texts: list[tuple[int | None, str | None]] = [(i, text) for i, text in enumerate(base)]
    texts += [(10 + i, text.upper().replace("É", "é")) for i, text in enumerate(base[:2])]
    texts += [(20 + i, base[0]) for i in range(7)]
    for i in range(6):
        near = base[i % 2].split()
        near[rng.randrange(len(near))] = "changed"
        texts.append((30 + i, " ".join(near)))
    texts += [(40, None), (41, ""), (42, " \n\t"), (43, "one"), (44, "One two"), (45, "one two"), (None, "no id here"), (None, base[1])]
    texts += [(46, "same row"), (46, "same row"), (47, "same id"), (47, "other text of the same id"), (48, "é\u0085ü\u001c x")]
    texts += [(50, sentence(20_000)), (51, "w " * 300), (52, base[2] + " " + base[3])]
    return texts
