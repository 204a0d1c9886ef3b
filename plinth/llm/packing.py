"""Pack tokenised documents into as few sequences of a fixed length as possible.

A document longer than a sequence is cut into full pieces and a rest; nothing else is cut. Pieces are
dealt to groups of a bounded size, and each group is packed by bin completion: take the longest
piece left, list the ways to fill the rest of its sequence that no other way dominates, follow the one
that wastes least first, and step back while the waste so far still leaves room for a better packing
than the best one known. The first packing known is best-fit decreasing. The search ends when it
reaches a lower bound of the number of sequences or its step limit.

Defined cases: a null text counts as empty and gives one piece with only the end token; repeated rows are
packed each on its own; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plinth.llm.ids import accepts_any_id
from plinth.session import require_checkpoint_dir

END_ID = 0
GROUP_PIECES = 10_000
MOST_TASKS = 10_000
# Longer words seldom come again, and in texts without spaces a word can be a whole document.
LONGEST_KEPT = 64


class WordEncoder(dict):
    """Token ids of words (as bytes), for a tokenizer that drops white space and encodes word by word.

    Words seen before are looked up. Two generations of them are kept, so memory stays bounded while
    frequent words stay in. Words over LONGEST_KEPT bytes are encoded each time.
    """

    def __init__(self, path: str, most_words: int = 250_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.older: dict[bytes, bytes] = {}
        self.most_words = most_words
        if self._encoded("One\ntwo, three") != b"".join(map(self._encoded, ("One", "two,", "three"))):
            raise ValueError(f"{path}: words are not encoded one by one")
        self.lowers = self._encoded("PLAIN") == self._encoded("plain")
        # Whether letters a-z go to the model as they are.
        self.plain = self._encoded("plain") == self._modelled("plain")

    def _encoded(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _modelled(self, word: str) -> bytes:
        return np.array([token.id for token in self.tokenizer.model.tokenize(word)], "<u4").tobytes()

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            letters = word.rstrip(b",.!?;:*#$%&")
            if len(letters) < len(word) and letters.isalpha():
                ids = self[letters] + self[word[len(letters):]]
            elif self.plain and word.isalpha() and word.islower():
                ids = self._modelled(word.decode())
            else:
                ids = self._encoded(word.decode())
        if len(word) > LONGEST_KEPT:
            return ids
        if len(self) >= self.most_words:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        """Token ids of a text as little-endian 32-bit numbers."""
        data = text.encode()
        # The tokenizer lower-cases letters itself, but looks for special tokens (<|...|>) before.
        if self.lowers and text.isascii() and "<|" not in text:
            data = data.lower()
        return b"".join(map(self.__getitem__, data.split()))


@lru_cache(maxsize=2)
def load_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Longest first, each into the fullest sequence that still has room."""
    rooms: list[tuple[int, int]] = []
    bins: list[list[int]] = []
    for length in sorted(lengths, reverse=True):
        at = bisect_left(rooms, (length, -1))
        if at < len(rooms):
            room, number = rooms.pop(at)
            bins[number].append(length)
        else:
            room, number = size, len(bins)
            bins.append([length])
        insort(rooms, (room - length, number))
    return bins


def fewest_possible(lengths: list[int], size: int) -> int:
    """A lower bound: pieces over half a sequence never meet, and only short ones fit beside them."""
    counts = np.bincount(lengths, minlength=size + 1)
    number, tokens = np.cumsum(counts), np.cumsum(counts * np.arange(size + 1))
    half, short = size // 2, np.arange(size // 2 + 1)
    alone = number[size] - number[size - short]
    middle = number[size - short] - number[half]
    room = middle * size - (tokens[size - short] - tokens[half])
    rest = tokens[half] - np.where(short > 0, tokens[short - 1], 0) - room
    return int((alone + middle + np.maximum(0, -(-rest // size))).max())


class _Pieces:
    """Lengths still to be packed, with their counts."""

    def __init__(self, lengths: list[int]):
        self.counts = Counter(lengths)
        self.sizes = sorted(self.counts)

    def take(self, lengths: list[int]) -> None:
        for length in lengths:
            self.counts[length] -= 1
            if not self.counts[length]:
                del self.counts[length]
                del self.sizes[bisect_left(self.sizes, length)]

    def put_back(self, lengths: list[int]) -> None:
        for length in lengths:
            if length not in self.counts:
                insort(self.sizes, length)
            self.counts[length] += 1

    def fillings(self, room: int, most: int = 12) -> list[list[int]]:
        """Ways to fill a room, least waste first; a perfect one dominates all others.

        A way is left out when a longer piece fits in the place of one of its pieces.
        """
        found: list[tuple[int, list[int]]] = []

        def extend(chosen: list[int], left: int, at: int) -> bool:
            at = min(at, bisect_right(self.sizes, left) - 1)
            if left in self.counts and self.counts[left] > chosen.count(left):
                found.append((0, [*chosen, left]))
                return True
            alone = False
            while at >= 0 and len(found) < most:
                length = self.sizes[at]
                if self.counts[length] > chosen.count(length):
                    more = left - length >= self.sizes[0]
                    if more and extend([*chosen, length], left - length, at):
                        return True
                    if not more and not alone:
                        found.append((left - length, [*chosen, length]))
                    alone = alone or not more
                at -= 1
            if at < 0 and not alone and left < (self.sizes[0] if self.sizes else room + 1):
                found.append((left, chosen))
            return False

        if extend([], room, len(self.sizes) - 1):
            return [found[-1][1]]
        return [chosen for _, chosen in sorted(found)] or [[]]


def complete_bins(lengths: list[int], size: int, most_steps: int | None = None) -> list[list[int]]:
    """Lengths by sequence: branch and bound over the ways to complete the sequence of the longest piece."""
    best = best_fit(lengths, size)
    total = sum(lengths)
    fewest = fewest_possible(lengths, size) if lengths else 0
    pieces, bins, open_ways, waste = _Pieces(lengths), [], [], 0
    steps = most_steps or 3 * len(lengths)
    forward = True
    while len(best) > fewest and steps > 0:
        if forward:
            if not pieces.sizes:
                best, forward = [list(lengths) for lengths in bins], False
                continue
            longest = pieces.sizes[-1]
            pieces.take([longest])
            open_ways.append((longest, iter(pieces.fillings(size - longest))))
            steps -= 1
        elif not open_ways:
            break
        else:
            undone = bins.pop()
            waste -= size - sum(undone)
            pieces.put_back(undone[1:])
        longest, ways = open_ways[-1]
        way = next(ways, None)
        while way is not None and waste + size - longest - sum(way) > (len(best) - 1) * size - total:
            way = next(ways, None)
        if way is None:
            pieces.put_back([longest])
            open_ways.pop()
            forward = False
            if not open_ways:
                break
            continue
        pieces.take(way)
        bins.append([longest, *way])
        waste += size - longest - sum(way)
        forward = True
    return best


def cut_documents(docs: DataFrame, tokenizer_path: str, size: int, id_col: str, text_col: str) -> DataFrame:
    """One row per piece: its document's id, ``piece``, ``start``, ``length`` and ``ids_crc32``."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = load_encoder(tokenizer_path)
        for batch in batches:
            rows = []
            for place, missing, text in zip(batch["id"], batch["missing"], batch["text"]):
                ids = encoder.ids(text) + np.array([END_ID], "<u4").tobytes()
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at:at + 4 * size]
                    rows.append((place, missing, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["id", "missing", "piece", "start", "length", "ids_crc32"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    return (docs.select(F.coalesce(id_col, F.lit(0)).alias("id"), F.isnull(id_col).alias("missing"), text.alias("text"))
            .mapInPandas(cut, "id long, missing boolean, piece int, start long, length long, ids_crc32 long")
            .select(F.when(~F.col("missing"), F.col("id")).alias(id_col), "piece", "start", "length", "ids_crc32"))


@accepts_any_id()
def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = 2_048, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Place every piece of every document: its columns with ``sequence_id`` and ``offset``.

    The tokenizer file must be readable under this path on every executor.
    """
    require_checkpoint_dir(docs.sparkSession)
    pieces = (cut_documents(docs, tokenizer_path, size, id_col, text_col)
              .withColumn("number", F.monotonically_increasing_id()).checkpoint())
    groups = pieces.where(F.col("length") < size).count() // GROUP_PIECES + 1

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        waiting = {length: rows.tolist() for length, rows in group.groupby("length").indices.items()}
        sequence, offset = np.empty(len(group), np.int64), np.empty(len(group), np.int64)
        first = int(group["group"].iloc[0]) << 32
        for number, lengths in enumerate(complete_bins(group["length"].tolist(), size)):
            at = 0
            for length in lengths:
                row = waiting[length].pop()
                sequence[row], offset[row] = first + number, at
                at += length
        return pd.DataFrame({"number": group["number"], "sequence_id": sequence, "offset": offset})

    columns = [id_col, "piece", "start", "length", "ids_crc32"]
    short = (pieces.where(F.col("length") < size)
             .withColumn("group", F.pmod(F.xxhash64("number"), F.lit(groups))))
    # Rows are short but take long to pack, so tasks are dealt by groups rather than by bytes.
    tasks = min(groups, MOST_TASKS)
    placed = short.select("group", "number", "length").repartition(tasks, "group").groupBy("group").applyInPandas(
        packed, "number long, sequence_id long, offset long")
    full = pieces.where(F.col("length") == size).select(
        *columns, (-1 - F.col("number")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return short.join(placed, "number").select(*columns, "sequence_id", "offset").unionByName(full)
