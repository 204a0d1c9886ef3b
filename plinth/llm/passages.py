"""Remove every passage that occurs more than once, found by a distributed merge sort of suffixes.

A window is a string of ``width`` bytes, and it goes when an equal one starts anywhere else. Windows are not sorted
one by one. The start of each holds one least 8-byte sequence by a hash order, its anchor; equal windows have it at
the same place, and neighbouring windows mostly share it. So the suffixes at the anchors stand for all windows:

1. Each block of texts names its anchors by a hash of the bytes that all windows of an anchor share. An anchor whose
   name nobody else has is unique. One whose whole surroundings are the same everywhere repeats with all its windows.
2. What is left lies at the edges of repeats. Each block sorts these suffixes and sends them as front-coded runs:
   how much each shares with the one before it, and the rest.
3. A loser tree merges the runs. It knows how far each suffix agrees with the last one put out, so a shared prefix is
   never compared again, and the order comes with the lengths that neighbours share. With the same lengths for the
   bytes before the anchors, these tell which windows have an equal one.

A block sends equal surroundings once, so copies do not gather in one task. An anchor with very many different
surroundings, such as one in a common line, is split into its single windows, which are dealt out by their content.

Defined cases: a null text counts as empty; texts shorter than a window stay whole; repeated rows are separate documents
and remove each other; null ids are kept as they are; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plinth.llm.shingles import BLOCK, BYTES, DOWN, UP, mixed

GRAM = 8
PIECE_BYTES = 1 << 18
BLOCK_BYTES = 1 << 21
RUN_BYTES = 1 << 25
COMMON = 10_000
REPEATED, OPEN, SPLIT = -1, -2, -3
RUNS = ("part int, block int, names array<long>, twice array<boolean>, low array<int>, high array<int>, "
        "shared array<int>, sizes array<int>, rests binary, lefts binary")


def spread(width: int) -> int:
    """How many starts of windows can share an anchor; its offsets fit in the bits of a long."""
    return min(63, width // 3)


class Anchored:
    """Anchors of some texts: ``at`` in the joined texts, and the first and last window that each stands for."""

    def __init__(self, texts: list[bytes], width: int):
        self.data, self.width = b"".join(texts), width
        codes = np.frombuffer(self.data, np.uint8)
        grams = codes.astype(np.uint64)
        for size in (1, 2, 4):
            grams = grams[:-size] | grams[size:] << np.uint64(8 * size)
        # The place in the low bits makes the first of equal sequences the least.
        least = (mixed(grams) & ~np.uint64(BLOCK * 2 - 1)) | np.arange(len(grams), dtype=np.uint64)
        reach = 1
        while reach < spread(width):
            step = min(reach, spread(width) - reach)
            least, reach = np.minimum(least[:-step], least[step:]), reach + step
        lengths = np.array([len(text) for text in texts])
        ends = np.repeat(np.cumsum(lengths), lengths)
        starts = np.flatnonzero(np.arange(len(codes)) + width <= ends)
        anchors = (least[starts] & np.uint64(BLOCK * 2 - 1)).astype(np.int64)
        new = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (ends[starts[1:]] != ends[starts[:-1]])]))
        self.at, self.first, self.last = anchors[new], starts[new], starts[np.append(new[1:], len(starts)) - 1]
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(BYTES[codes] * UP[:len(codes)], out=self.sums[1:])

    def _named(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stop] - self.sums[start]) * DOWN[start])

    def cores(self) -> np.ndarray:
        """Names of the bytes that every window with this anchor has after it."""
        return self._named(self.at, self.at + self.width - spread(self.width) + 1).view(np.int64)

    def contexts(self) -> np.ndarray:
        """Names of all bytes of the windows of each anchor, and of its place in them."""
        place = (self.at - self.first) * 64 + self.at - self.last
        return mixed(self._named(self.first, self.last + self.width) + place.astype(np.uint64)).view(np.int64)

    def split(self, which: np.ndarray) -> np.ndarray:
        """Replace the anchors chosen by one for each of their windows; returns where each new one came from."""
        counts = np.where(which, self.last - self.first + 1, 1)
        source = np.repeat(np.arange(len(counts)), counts)
        step = np.arange(len(source)) - np.repeat(np.cumsum(counts) - counts, counts)
        self.first = self.first[source] + step
        self.last = np.where(which[source], self.first, self.last[source])
        self.at = self.at[source]
        return source


def _anchored(texts: list[bytes], width: int) -> Iterator[tuple[Anchored, np.ndarray, np.ndarray]]:
    """Anchors of all texts in pieces of bounded size, with each anchor's text and how far its piece shifts it."""
    pieces, size = [], 0
    for number, text in enumerate(texts):
        # Pieces overlap, so that each window lies in one of them.
        for start in range(0, len(text) - width + 1, PIECE_BYTES):
            pieces.append((number, start, text[start:start + PIECE_BYTES + width - 1]))
            size += len(pieces[-1][2])
            if size > BLOCK - PIECE_BYTES - width:
                yield _of_pieces(pieces, width)
                pieces, size = [], 0
    if pieces:
        yield _of_pieces(pieces, width)


def _of_pieces(pieces: list[tuple[int, int, bytes]], width: int) -> tuple[Anchored, np.ndarray, np.ndarray]:
    found = Anchored([piece for _, _, piece in pieces], width)
    begins = np.cumsum([0, *(len(piece) for _, _, piece in pieces[:-1])])
    of = np.searchsorted(begins, found.first, "right") - 1
    return found, np.array([number for number, _, _ in pieces])[of], np.array([start for _, start, _ in pieces])[of] - begins[of]


def _name_anchors(width: int):
    """Each block's different anchors by the names of their shared bytes and of their surroundings."""
    def name(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [np.stack([found.cores(), found.contexts()]) for found, _, _ in _anchored(list(rows["text"]), width)]
        both = np.concatenate([np.empty((2, 0), np.int64), *parts], axis=1)
        order = np.lexsort(both)
        both = both[:, order]
        new = np.flatnonzero(np.concatenate([[True], (both[:, 1:] != both[:, :-1]).any(axis=0)])[:len(order)])
        return pd.DataFrame({"block": rows["block"].iloc[0], "core": both[0][new], "context": both[1][new],
                             "twice": np.diff(np.append(new, len(order))) > 1})
    return name


def _looked_up(names: np.ndarray, known: pd.DataFrame) -> np.ndarray:
    """The value of each name in a table of ``name`` and ``value``, or 0."""
    known = known.sort_values("name")
    keys, values = known["name"].to_numpy(), known["value"].to_numpy()
    if not len(keys):
        return np.zeros(len(names), np.int64)
    place = np.minimum(np.searchsorted(keys, names), len(keys) - 1)
    return np.where(keys[place] == names, values[place], 0)


def shared_prefix(one: bytes, two: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which ``known`` bytes need no comparison."""
    size = min(len(one), len(two))
    differ = int.from_bytes(one[known:size]) ^ int.from_bytes(two[known:size])
    return size - (differ.bit_length() + 7) // 8


def _send_runs(width: int, parts: int):
    """The open suffixes of a block as sorted, front-coded runs, one for each merging task that they go to."""
    def send(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        items: dict[int, list] = {}
        for found, _, _ in _anchored(list(rows["text"]), width):
            cores = found.cores()
            status = _looked_up(cores, known)
            source = found.split(status == SPLIT)
            status, names = status[source], found.contexts()
            keys = np.where(status == SPLIT, names, cores[source]) % parts
            is_open = status <= OPEN
            for name, key, at, first, last in zip(*(column[is_open].tolist() for column in (
                    names, keys, found.at, found.first, found.last))):
                if name in items:
                    items[name][1] = True
                else:
                    items[name] = [key, False, found.data[at:last + width], found.data[first:at][::-1], at - last, at - first]
        runs: dict[int, list] = {}
        for name, (key, *item) in items.items():
            runs.setdefault(key, []).append((item[1], name, item[0], *item[2:]))
        return pd.DataFrame([(key, rows["block"].iloc[0], *_front_coded(sorted(run), width)) for key, run in runs.items()],
                            columns=[column.split()[0] for column in RUNS.split(", ")])
    return send


def _front_coded(run: list[tuple], width: int) -> tuple:
    suffixes, names, twice, lefts, low, high = zip(*run)
    shared = [0, *map(shared_prefix, suffixes, suffixes[1:])]
    rests = [suffix[known:] for suffix, known in zip(suffixes, shared)]
    return (names, twice, low, high, shared, [len(rest) for rest in rests], b"".join(rests),
            b"".join(left.ljust(spread(width), b"\0") for left in lefts))


def decoded(shared: np.ndarray, sizes: np.ndarray, rests: bytes) -> Iterator[tuple[int, bytes]]:
    """The suffixes of a front-coded run, each with the length that it shares with the one before."""
    suffix, at = b"", 0
    for known, size in zip(shared.tolist(), sizes.tolist()):
        suffix = suffix[:known] + rests[at:at + size]
        at += size
        yield known, suffix


def merge_runs(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int]]:
    """Merge sorted runs in a loser tree: per suffix its run, and the length that it shares with the one put out before.

    Every waiting suffix carries how far it agrees with the last winner that it met. Of two, the one that agrees
    further comes first; only equal lengths need a comparison, and it starts behind them.
    """
    ended = (-1, b"")
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    # Losers by inner node; at first every node waits for its second player.
    tree: list[tuple[int, bytes, int] | None] = [None] * leaves

    def play(known: int, suffix: bytes, run: int) -> tuple[int, bytes, int] | None:
        node = (run + leaves) >> 1
        while node:
            other = tree[node]
            if other is None:
                tree[node] = (known, suffix, run)
                return None
            if other[0] > known:
                tree[node] = (known, suffix, run)
                known, suffix, run = other
            elif other[0] == known >= 0:
                common = shared_prefix(suffix, other[1], known)
                if other[1][common:common + 1] < suffix[common:common + 1]:
                    tree[node] = (common, suffix, run)
                    known, suffix, run = other
                else:
                    tree[node] = (common, *other[1:])
            node >>= 1
        return known, suffix, run

    best = None
    for run in range(leaves):
        best = play(*(next(runs[run], ended) if run < len(runs) else ended), run) or best
    while best and best[0] >= 0:
        yield best[2], best[0]
        best = play(*next(runs[best[2]], ended), best[2])


def _repeated_windows(shared: np.ndarray, lefts: np.ndarray, low: np.ndarray, high: np.ndarray, times: np.ndarray,
                      width: int) -> np.ndarray:
    """Per suffix in sorted order a bit for each offset of a window before it that has an equal one."""
    count = len(shared)
    order = np.argsort(np.ascontiguousarray(lefts).view(f"S{lefts.shape[1]}").ravel(), kind="stable")
    differ = lefts[order[1:]] != lefts[order[:-1]]
    agree = np.concatenate([[0], np.where(differ.any(axis=1), differ.argmax(axis=1), lefts.shape[1])])
    gone, left = np.zeros(count, np.int64), np.empty(count, np.int64)
    for offset in range(lefts.shape[1]):
        has = np.flatnonzero((low <= offset) & (offset <= high))
        left[order] = np.cumsum(agree < offset)
        # Equal windows agree in all bytes after the anchor and in all before it.
        windows = np.cumsum(shared < width - offset)[has] * (count + 1) + left[has]
        _, same = np.unique(windows, return_inverse=True)
        gone[has[np.bincount(same, times[has])[same] > 1]] |= 1 << offset
    return gone


def _merge(width: int):
    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        runs = [decoded(*run) for run in zip(rows["shared"], rows["sizes"], rows["rests"])]
        of, shared = np.array(list(merge_runs(runs)), np.int64).reshape(-1, 2).T
        # A stable sort by run gives the place of each run's suffixes in the merged order.
        place = np.argsort(of, kind="stable")

        def merged(values: np.ndarray) -> np.ndarray:
            found = np.empty_like(values)
            found[place] = values
            return found

        lefts, low, high, twice, names = (merged(np.concatenate(list(column))) for column in (
            (np.frombuffer(left, np.uint8).reshape(-1, spread(width)) for left in rows["lefts"]),
            rows["low"], rows["high"], rows["twice"], rows["names"]))
        gone = _repeated_windows(shared, lefts, low, high, 1 + twice.astype(np.int64), width)
        return pd.DataFrame({"block": rows["block"].to_numpy()[of], "name": names, "value": gone})[gone != 0]
    return merge


def _cut(width: int):
    """Each text without the bytes that its repeated windows cover."""
    def cut(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        texts = list(rows["text"])
        begins = np.cumsum([0, *(len(text) + 1 for text in texts)])
        change = np.zeros(begins[-1], np.int32)
        status_of, gone_of = known[known["value"] < 0], known[known["value"] > 0]
        for found, text, shift in _anchored(texts, width):
            status = _looked_up(found.cores(), status_of)
            source = found.split(status == SPLIT)
            status, shift = status[source], (shift + begins[text])[source]
            gone = np.where(status <= OPEN, _looked_up(found.contexts(), gone_of), 0)
            whole = status == REPEATED
            np.add.at(change, (found.first + shift)[whole], 1)
            np.add.at(change, (found.last + shift)[whole] + width, -1)
            for offset in range(spread(width)):
                starts = (found.at + shift - offset)[gone >> offset & 1 == 1]
                np.add.at(change, starts, 1)
                np.add.at(change, starts + width, -1)
        covered = np.cumsum(change) > 0
        found = []
        for text, begin in zip(texts, begins):
            out = covered[begin:begin + len(text)]
            spans = np.count_nonzero(out[1:] & ~out[:-1]) + out[:1].sum()
            found.append((len(text), out.sum(), spans, np.frombuffer(text, np.uint8)[~out].tobytes()))
        return pd.DataFrame({"id": rows["id"]}).join(
            pd.DataFrame(found, columns=["n_bytes", "n_removed", "n_spans", "kept"], index=rows.index))
    return cut


def remove_passages(docs: DataFrame, width: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the bytes left of its text.

    A byte goes when a string of ``width`` bytes (12 at least) that covers it also starts elsewhere, in the same document
    or another.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    total = docs.agg(F.sum(F.octet_length(text_col))).head()[0] or 0
    blocks, parts = total // BLOCK_BYTES + 1, total // RUN_BYTES + 1
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn(
        "block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int"))
    # All three passes below read the texts from one shuffle by block.
    named = texts.groupBy("block").applyInPandas(_name_anchors(width), "block int, core long, context long, twice boolean")
    same = Window.partitionBy("core")
    status = F.when(F.min("context").over(same) == F.max("context").over(same), REPEATED).when(
        F.count(F.lit(1)).over(same) > COMMON, SPLIT).otherwise(OPEN)
    shared = (F.count(F.lit(1)).over(same) > 1) | F.col("twice")
    known = (named.select("block", F.col("core").alias("name"), status.cast("long").alias("value"), shared.alias("shared"))
             .where("shared").drop("shared"))
    runs = texts.groupBy("block").cogroup(known.groupBy("block")).applyInPandas(_send_runs(width, parts), RUNS)
    gone = runs.groupBy("part").applyInPandas(_merge(width), "block int, name long, value long")
    id_type = docs.schema[id_col].dataType.simpleString()
    return (texts.groupBy("block").cogroup(known.unionByName(gone).groupBy("block"))
            .applyInPandas(_cut(width), f"id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumnRenamed("id", id_col))
