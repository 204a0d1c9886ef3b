"""Fingerprints of texts that survive edits: sets of digests of content-defined chunks.

A gear hash rolls over the text's bytes, and a chunk ends where the hash is small. The limit is stricter
before the usual chunk size and looser after it, which keeps sizes close together. A boundary depends on
the 32 bytes before it only, so an insertion changes the chunks around it and no others. A fingerprint
lists each distinct chunk with its length. Two fingerprints are compared by containment: the length of
the chunks they share, relative to the shorter text.

Defined cases: a null text counts as empty and has an empty fingerprint; two empty fingerprints are alike
(1), an empty and another are not (0); null ids come first in order; repeated ids follow each other in the
order of their texts; the only row of a table is followed by itself.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.llm.ids import accepts_any_id

LEAST, USUAL, MOST = 8, 32, 1024
STRICT, LOOSE = 2**32 // 128, 2**32 // 16
GEAR = np.random.default_rng(20).integers(0, 2**32, 256, dtype=np.uint32)
FIRST_ID = -(2**63)


def gear_hashes(data: bytes) -> np.ndarray:
    """At each byte the sum of the last 32 bytes' gear values, shifted by their distance, modulo 2**32."""
    total = GEAR[np.frombuffer(data, np.uint8)]
    for span in (1, 2, 4, 8, 16):
        total[span:] += total[:-span] << np.uint32(span)
    return total


def chunk_ends(data: bytes) -> list[int]:
    small = gear_hashes(data)
    loose = np.flatnonzero(small < LOOSE)
    strict = (loose[small[loose] < STRICT] + 1).tolist()
    loose = (loose + 1).tolist()
    ends, start = [], 0
    while len(data) - start > LEAST:
        end = min(len(data), start + MOST)
        i = bisect_left(strict, start + LEAST)
        if i < len(strict) and strict[i] < start + USUAL:
            end = strict[i]
        else:
            i = bisect_left(loose, start + USUAL)
            if i < len(loose):
                end = min(end, loose[i])
        ends.append(end)
        start = end
    if start < len(data):
        ends.append(len(data))
    return ends


def chunks(text: str) -> dict[str, int]:
    """Length in bytes of each distinct chunk, by its digest."""
    data, start, found = text.encode(), 0, {}
    for end in chunk_ends(data) if data else ():
        found[xxhash.xxh64_hexdigest(data[start:end])[:12]] = end - start
        start = end
    return found


def fingerprint(lengths: dict[str, int]) -> str:
    """Per chunk 12 hexadecimal digits of digest and 4 of length, in the order of the text."""
    return "".join([f"{digest}{length:04x}" for digest, length in lengths.items()])


def containment(a: dict[str, int], b: dict[str, int]) -> float:
    if not a or not b:
        return float(not a and not b)
    return sum(a[digest] for digest in a.keys() & b.keys()) / min(sum(a.values()), sum(b.values()))


def _with_next(docs: DataFrame, id_col: str, text_col: str, rows_per_part: int) -> DataFrame:
    """Deal rows to parts by ranges of ids; the first rows of a part also end the part before it."""
    rows = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       F.coalesce(F.col(id_col), F.lit(FIRST_ID)).alias("place"))
    parts = min(100_000, docs.count() // rows_per_part + 1)
    shares = [i / parts for i in range(1, parts)]
    low, splits = rows.agg(F.min("place"), F.percentile_approx("place", F.array(*map(F.lit, shares)), 10 * parts)
                           if shares else F.lit(None)).head()
    starts = np.unique([low if low is not None else 0, *(splits or [])])

    @F.pandas_udf("array<int>")
    def parts_of(places: pd.Series) -> pd.Series:
        part = np.searchsorted(starts, places, "right") - 1
        first = starts[part] == places
        return pd.Series([[p, (p - 1) % len(starts)] if f else [p] for p, f in zip(part.tolist(), first)])

    return rows.select("*", F.posexplode(parts_of("place")).alias("copied", "part"))


@accepts_any_id()
def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       rows_per_part: int = 1_000) -> DataFrame:
    """Fingerprint each text and an edited one, whose last quarter comes from the start of the next text.

    Returns the id, ``n_chars``, ``edited_sha256``, both fingerprints, and how near the text's is to the
    edited text's and to the next text's.
    """
    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before, of_part = None, None
        for batch in batches:
            found = []
            for place, text, copied, part in zip(batch["place"], batch["text"], batch["copied"], batch["part"]):
                own = chunks(text)
                if before and part == of_part:
                    last_place, last_text, last = before
                    moved = len(last_text) // 4
                    edited_text = last_text[:len(last_text) - moved] + text[:moved]
                    edited = chunks(edited_text)
                    found.append((last_place, len(last_text), hashlib.sha256(edited_text.encode()).hexdigest(),
                                  fingerprint(last), fingerprint(edited), containment(last, edited), containment(last, own)))
                before, of_part = None if copied else (place, text, own), part
            yield pd.DataFrame(found, columns=names)

    names = ["place", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    schema = ("place long, n_chars long, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")
    return (_with_next(docs, id_col, text_col, rows_per_part).repartition("part")
            .sortWithinPartitions("part", "copied", "place", "text")
            .mapInPandas(compared, schema)
            .select(F.nullif("place", F.lit(FIRST_ID)).alias(id_col), *names[1:]))
