"""Judge urls by a list of host and path rules, held as a sorted array of 64-bit digests.

A rule is a host and the start of a path, written together (``example.net/en/``). It fits its host and
all subdomains when the url's path starts with the rule's; of several, the longest wins. The list goes
into one file that every executor gets and memory-maps: sorted xxhash digests, then the rules' full
text. Each url yields the texts that a fitting rule could have, their digests are looked up by a
vectorised binary search, and a hit counts only when the full text is the same.

Defined cases: a null url, or one without ``://``, has an empty host and path and fits no rule; what no
rule fits is allowed; an empty list allows everything.
"""

from __future__ import annotations

import atexit
import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm.words import lower_ascii

PARTS = r"^(?s:.*?)://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 1))


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 2)


class RuleIndex:
    """Read access to a rule file. The arrays stay on disk; the system pages in what lookups touch."""

    def __init__(self, path: str):
        rules, widths, self.most_labels = (int(x) for x in np.fromfile(path, np.uint64, 3))
        at = 24

        def part(kind: type, count: int) -> np.ndarray:
            nonlocal at
            start, at = at, at + count * np.dtype(kind).itemsize
            return np.memmap(path, kind, "r", start, (count,)) if count else np.empty(0, kind)

        self.digests = part(np.uint64, rules)
        self.starts = part(np.uint64, rules + 1)
        self.path_lengths = part(np.uint64, widths).tolist()
        self.blocks = part(np.uint8, rules)
        self.texts = part(np.uint8, int(self.starts[-1]))

    @staticmethod
    def write(path: str, rules: Iterable[tuple[str, str, bool]]) -> None:
        """``rules``: host, start of the path, and whether it blocks. Of repeated rules the last one counts."""
        blocks = {(host + start).encode(): block for host, start, block in rules}
        lengths = sorted({len(text.decode().partition("/")[2]) + 1 if b"/" in text else 0 for text in blocks})
        most_labels = max((text.partition(b"/")[0].count(b".") + 1 for text in blocks), default=0)
        order = sorted(blocks, key=lambda text: (xxhash.xxh64_intdigest(text), text))
        with open(path, "wb") as file:
            for kind, values in (
                    (np.uint64, [len(order), len(lengths), most_labels]),
                    (np.uint64, [xxhash.xxh64_intdigest(text) for text in order]),
                    (np.uint64, np.cumsum([0, *map(len, order)])),
                    (np.uint64, lengths),
                    (np.uint8, [blocks[text] for text in order])):
                file.write(np.asarray(values, kind).tobytes())
            file.write(b"".join(order))

    def find(self, texts: list[bytes]) -> np.ndarray:
        """The number of the rule with exactly this text, or -1."""
        keys = np.fromiter(map(xxhash.xxh64_intdigest, texts), np.uint64, len(texts))
        first = np.searchsorted(self.digests, keys)
        found = np.full(len(texts), -1)
        inside = np.flatnonzero(first < len(self.digests))
        for i in inside[self.digests[first[inside]] == keys[inside]]:
            rule = int(first[i])
            while rule < len(self.digests) and self.digests[rule] == keys[i]:
                if self.text(rule) == texts[i]:
                    found[i] = rule
                    break
                rule += 1
        return found

    def text(self, rule: int) -> bytes:
        return self.texts[int(self.starts[rule]):int(self.starts[rule + 1])].tobytes()

    def candidates(self, host: str, path: str) -> list[bytes]:
        """Texts of all rules that would fit, longest host first. No host is longer than that of the longest rule."""
        starts = [path[:n] for n in self.path_lengths if n <= len(path)]
        labels = host.rsplit(".", self.most_labels)[-self.most_labels:]
        return [(".".join(labels[i:]) + start).encode() for i in range(len(labels)) for start in starts]


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, bool]], url_col: str = "url") -> DataFrame:
    """The input rows as struct ``row`` with ``host``, ``path``, ``rule`` (null for none) and ``verdict``."""
    name = _share_rules(pages.sparkSession, rules)

    @F.pandas_udf("rule string, verdict string")
    def judged(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        index = RuleIndex(SparkFiles.get(name))
        for hosts, paths in batches:
            texts = [index.candidates(host, path) for host, path in zip(hosts, paths)]
            found = index.find([text for url in texts for text in url])
            best, at = [], 0
            for url in texts:
                fitting = [rule for rule in found[at:at + len(url)] if rule >= 0]
                best.append(max(fitting, key=lambda rule: len(index.text(rule)), default=None))
                at += len(url)
            yield pd.DataFrame({
                "rule": [None if rule is None else index.text(rule).decode() for rule in best],
                "verdict": ["block" if rule is not None and index.blocks[rule] else "allow" for rule in best]})

    url = F.col(f"row.{url_col}")
    parts = pages.select(F.struct("*").alias("row")).select("row", url_host(url).alias("host"), url_path(url).alias("path"))
    return parts.withColumn("judged", judged("host", "path")).select("row", "host", "path", "judged.*")


def _share_rules(spark: SparkSession, rules: Iterable[tuple[str, str, bool]]) -> str:
    """Write the rule file on the driver and have Spark copy it to every executor."""
    path = os.path.join(tempfile.mkdtemp(prefix="url-rules-"), f"url-rules-{uuid.uuid4().hex}.bin")
    RuleIndex.write(path, rules)
    # Executors may ask for it as long as the program runs.
    atexit.register(os.remove, path)
    spark.sparkContext.addFile(path)
    return os.path.basename(path)
