"""Remove long passages that occur earlier in the corpus, found by recompression.

The words of a text are compressed in rounds. First each run of one word becomes a symbol. Then every
round splits all symbols into left and right ones by a hash of their names and merges each left symbol with
a right one that follows it. Names come from hashes, so equal words get equal symbols all over the corpus
without any exchange. How a symbol came about depends on few words around it; an occurrence of a passage
contains every symbol whose words and surroundings lie inside it, wherever the passage stands.

So a window of words can only occur twice if all symbols inside it do. Spark counts the symbols' names, and
only windows without a unique symbol are compared, by 128-bit hashes of all their words. Whole texts are the
highest symbols: of equal texts only the first is searched.

A symbol or window that very many documents share is met once per block of documents before it is shuffled, so
none gathers in one task.

Defined cases: a null text has no words; null ids come last in order; rows with the same id are separate
documents in an order of their own, and of repeated rows the first stays whole; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plinth.llm.ids import accepts_any_id
from plinth.llm.shingles import BASE, mixed, sequence_hashes, word_hashes
from plinth.session import require_checkpoint_dir

ROUNDS = 4
FAR = 1 << 40
BLOCK_BYTES = 1 << 21
LAST_ID = 2**63 - 1
# Places are numbered from 0 in each document; of rows with the same id, copy n starts at n * COPY.
COPY = 1 << 40
# Rows of symbols: a place as it is, KNOWN - place once the symbol is known to repeat, or no place.
NOWHERE, KNOWN = -1, -2


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of several texts with a 0 before, between and after them, and where each text starts."""
    parts, starts, at = [np.zeros(1, np.uint64)], [], 1
    for text in texts:
        words = word_hashes(text)
        parts += [words, np.zeros(1, np.uint64)]
        starts.append(at)
        at += len(words) + 1
    return np.concatenate(parts), np.array([*starts, at])


def _runs(names: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    first = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
    after = np.append(first[1:], len(names))
    length = (after - first).astype(np.uint64)
    end = names[first] == 0
    merged = np.where((length > 1) & ~end, mixed(names[first] * np.uint64(BASE) + length), names[first])
    # That a run ends here shows in the words next to it. The end of a text keeps its range, so that no symbol depends on
    # the text beyond, which may be another one the next time.
    return (merged, np.where(end, -FAR, low[np.maximum(first - 1, 0)]),
            np.where(end, FAR, high[np.minimum(after, len(names) - 1)]))


def _pairs(names: np.ndarray, low: np.ndarray, high: np.ndarray, salt: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    left = (mixed(names + np.uint64(salt)) & np.uint64(1)).astype(bool) & (names != 0)
    right = ~left & (names != 0)
    pair = np.append(left[:-1] & right[1:], False)
    keep = ~np.concatenate([[False], pair[:-1]])
    following = np.append(names[1:], np.uint64(0))
    merged = np.where(pair, mixed(names * np.uint64(BASE) + following), names)
    # A left symbol is settled by the one after it, a right one by the one before it.
    high = np.where(left, np.append(high[1:], FAR), high)
    low = np.where(right, np.concatenate([[-FAR], low[:-1]]), low)
    return merged[keep], low[keep], high[keep]


def symbols(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the symbols that fit in a window, and the range of words that each depends on."""
    ends = words == 0
    at = np.arange(len(words))
    names, low, high = _runs(words, np.where(ends, -FAR, at), np.where(ends, FAR, at + 1))
    for salt in range(ROUNDS):
        names, low, high = _pairs(names, low, high, salt)
    fit = high - low <= width
    return names[fit], low[fit], high[fit]


def open_windows(words: np.ndarray, low: np.ndarray, high: np.ndarray, width: int) -> np.ndarray:
    """Starts of the windows that lie in one text and contain none of the given ranges."""
    last = len(words) - width
    if last < 0:
        return np.empty(0, np.int64)
    ends = np.flatnonzero(words == 0)
    first = np.maximum(np.concatenate([high, ends + 1]) - width, 0)
    after = np.concatenate([low, ends]) + 1
    inside = first <= last
    change = np.bincount(first[inside], minlength=last + 2)[:last + 2] - np.bincount(
        np.minimum(after[inside], last + 1), minlength=last + 2)
    return np.flatnonzero(np.cumsum(change[:last + 1]) == 0)


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Rows in blocks of about BLOCK_BYTES of text, with their joined words."""
    for batch in batches:
        texts = [text.encode() for text in batch["text"]]
        block = np.cumsum([len(text) for text in texts]) // BLOCK_BYTES
        for start in np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]])) if texts else ():
            stop = np.searchsorted(block, block[start], "right")
            yield batch.iloc[start:stop], *_joined(texts[start:stop])


def _name_symbols(width: int):
    """Symbols of each document by name. Those met again in the same block are known to repeat already."""
    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, words, starts in _blocks(batches):
            names, low, _ = symbols(words, width)
            of = np.searchsorted(starts, low, "right") - 1
            number = np.arange(len(names)) - np.searchsorted(low, starts[:-1])[of]
            _, first, same, count = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
            known = count[same] > 1
            place = rows["copy"].to_numpy()[of] * COPY + number
            # The known ones are dealt out evenly; one row without a place tells the other blocks.
            tell = first[count > 1]
            yield pd.DataFrame({
                "name": np.concatenate([np.where(known, mixed(low.astype(np.uint64)), names), names[tell]]).view(np.int64),
                "id": np.concatenate([rows["id"].to_numpy()[of], np.zeros(len(tell), np.int64)]),
                "at": np.concatenate([np.where(known, KNOWN - place, place), np.full(len(tell), NOWHERE)])})
    return name


def _repeated_symbols(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of rows sorted by name, those that are known to repeat or have their name in a neighbouring row."""
    held = pd.DataFrame()
    for batch in batches:
        rows = pd.concat([held, batch], ignore_index=True)
        name, at = rows["name"].to_numpy(), rows["at"].to_numpy()
        same = name[1:] == name[:-1]
        repeats = np.append(same, False) | np.concatenate([[False], same])
        rows["at"] = np.where(repeats & (at >= 0), KNOWN - at, at)
        # The last row waits for the next batch, where its name may go on.
        held = rows.iloc[-1:]
        yield _known_places(rows.iloc[:-1])
    if len(held):
        yield _known_places(held)


def _known_places(rows: pd.DataFrame) -> pd.DataFrame:
    known = rows[rows["at"] <= KNOWN]
    return pd.DataFrame({"id": known["id"], "at": KNOWN - known["at"]})


def _hash_windows(width: int):
    """Windows that may repeat, by a 128-bit hash of their words. Of equal ones in a block only the first is
    compared with other blocks; the later ones are known to go."""
    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, words, starts in _blocks(batches):
            _, low, high = symbols(words, width)
            unique = np.ones(len(low), bool)
            first = np.searchsorted(low, starts[:-1])
            for begin, copy, numbers in zip(first, rows["copy"], rows["numbers"]):
                if numbers is not None:
                    unique[begin + numbers[numbers // COPY == copy] % COPY] = False
            at = open_windows(words, low[unique], high[unique], width)
            if not len(at):
                continue
            one, two = sequence_hashes(words, width)[at], sequence_hashes(mixed(words), width)[at]
            of = np.searchsorted(starts, at, "right") - 1
            place = rows["copy"].to_numpy()[of] * COPY + at - starts[of]
            ids = rows["id"].to_numpy()[of]
            order = np.lexsort((place, ids, two, one))
            one, two, ids, place = one[order], two[order], ids[order], place[order]
            known = np.concatenate([[False], (one[1:] == one[:-1]) & (two[1:] == two[:-1])])
            yield pd.DataFrame({"one": one[~known].view(np.int64), "two": two[~known].view(np.int64), "id": ids[~known],
                                "at": place[~known], "length": 0})
            # Known ones that follow each other go as one span.
            order = np.lexsort((place[known], ids[known]))
            ids, place = ids[known][order], place[known][order]
            begin = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (place[1:] != place[:-1] + 1)])[:len(ids)])
            length = np.diff(np.append(begin, len(ids)))
            yield pd.DataFrame({"one": mixed(place[begin].astype(np.uint64)).view(np.int64), "two": 0, "id": ids[begin],
                                "at": place[begin], "length": length})
    return windows


def _later_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of rows sorted by hash and place, the spans known to go and every window but the first of each hash."""
    last = (None, None)
    for batch in batches:
        window = batch[batch["length"] == 0]
        one, two = window["one"].to_numpy(), window["two"].to_numpy()
        if len(window):
            later = np.concatenate([[(one[0], two[0]) == last], (one[1:] == one[:-1]) & (two[1:] == two[:-1])])
            last = (one[-1], two[-1])
            yield window[later][["id", "at"]].assign(length=1)
        yield batch[batch["length"] > 0][["id", "at", "length"]]


def _without(width: int, text_col: str):
    """Each text without the words that its spans of windows cover."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text, copy, whole, at, length in zip(*(batch[c] for c in ("text", "copy", "whole", "at", "length"))):
                words = text.encode().split()
                total = len(words)
                if whole and total >= width:
                    words = []
                elif at is not None:
                    own = at // COPY == copy
                    begin = at[own] % COPY
                    change = np.bincount(begin, minlength=total + 1) - np.bincount(
                        begin + length[own] + width - 1, minlength=total + 1)
                    keep = np.cumsum(change[:total]) == 0
                    words = [words[i] for i in np.flatnonzero(keep)]
                found.append((total, total - len(words), b" ".join(words).decode()))
            yield pd.DataFrame({"id": batch["id"]}).join(
                pd.DataFrame(found, columns=["n_words", "n_removed", text_col], index=batch.index))
    return cut


@accepts_any_id()
def remove_repeats(docs: DataFrame, width: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id, ``n_words``, ``n_removed``, and its text without repeats, words joined by a space.

    A word goes when a window of ``width`` words that covers it also starts earlier: in a document with a
    smaller id, or before in the same one.
    """
    require_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    hashed = docs.select(F.coalesce(id_col, F.lit(LAST_ID)).alias("id"), text.alias("text"),
                         F.xxhash64(text).alias("one"), F.xxhash64(F.lit(1), text).alias("two"))
    copy = F.row_number().over(Window.partitionBy("id").orderBy("one", "two")).cast("long") - 1
    thin = hashed.select("id", "one", "two").withColumn("copy", copy)
    firsts = thin.groupBy("one", "two").agg(F.min(F.struct("id", "copy")).alias("first"))
    later = (thin.join(firsts, ["one", "two"]).where(F.struct("id", "copy") > F.col("first"))
             .groupBy("id").agg(F.collect_set("copy").alias("later")).checkpoint())

    # All three passes below read the texts from one shuffle by id.
    texts = hashed.withColumn("copy", copy).join(later, "id", "left").select(
        "id", "text", "copy", F.coalesce(F.array_contains("later", F.col("copy")), F.lit(False)).alias("whole"))
    searched = texts.where(~F.col("whole")).drop("whole")
    names = (searched.mapInPandas(_name_symbols(width), "name long, id long, at long")
             .repartition("name").sortWithinPartitions("name").mapInPandas(_repeated_symbols, "id long, at long"))
    numbers = names.groupBy("id").agg(F.collect_list("at").alias("numbers"))
    windows = (searched.join(numbers, "id", "left")
               .mapInPandas(_hash_windows(width), "one long, two long, id long, at long, length long")
               .repartition("one").sortWithinPartitions("one", "two", "id", "at")
               .mapInPandas(_later_windows, "id long, at long, length long"))
    spans = windows.groupBy("id").agg(F.collect_list("at").alias("at"), F.collect_list("length").alias("length"))
    return (texts.join(spans, "id", "left")
            .mapInPandas(_without(width, text_col), f"id long, n_words long, n_removed long, `{text_col}` string")
            .select(F.nullif("id", F.lit(LAST_ID)).alias(id_col), "n_words", "n_removed", text_col))
