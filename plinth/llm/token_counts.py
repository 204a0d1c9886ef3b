"""Token counts of whole texts with a SentencePiece model.

A text up to ``chunk_chars`` is encoded at once. A longer one is encoded in chunks that overlap, so
memory stays bounded however long it is. Two neighbouring chunks are spliced where both have a token
boundary that no other text around it can change: a space after a character other than a space, when
no piece of the vocabulary crosses such a place. When an overlap has no such boundary, it is widened
until it has one or the text ends.

Defined cases: a null text counts as empty and has no tokens; repeated rows each get their count; an
empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
WORD_START = re.compile(r"[^ ▁](?= )")


@lru_cache(maxsize=4)
def load_model(path: str) -> SentencePieceProcessor:
    """The model, if its encoding of a text can be cut at the starts of words.

    That holds when no piece has a space after another character, and when the model neither drops
    nor merges spaces.
    """
    model = SentencePieceProcessor(model_file=path)
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
        raise ValueError(f"{path}: a piece crosses the start of a word")
    if model.encode("a  b ", out_type=str)[-1] != SPACE:
        raise ValueError(f"{path}: the model drops spaces")
    return model


def count_tokens(model: SentencePieceProcessor, text: str, chunk_chars: int = 20_000, overlap: int = 400) -> int:
    """Tokens of a text, encoded in overlapping chunks when it is longer than ``chunk_chars``."""
    if len(text) <= chunk_chars:
        return len(model.encode(text))
    total, start, counted = 0, 0, -1
    while True:
        stop = min(len(text), start + chunk_chars + overlap)
        splice = None
        while True:
            ends = [end for _, end in model.encode(text[start:stop], return_type="offset_mapping")["offsets"]]
            if stop == len(text):
                return total + sum(start + end > counted for end in ends)
            stable = WORD_START.search(text, start + chunk_chars, stop)
            splice = stable.end() if stable else None
            if splice is not None and splice - start in ends:
                break
            stop = min(len(text), stop + (stop - start - chunk_chars))
        total += sum(counted < start + end <= splice for end in ends)
        start, counted = start + chunk_chars, splice


def token_count(text: Column, model_path: str, chunk_chars: int = 20_000, overlap: int = 400) -> Column:
    """Number of tokens of each text. The model file must be readable under this path on every executor."""

    @F.pandas_udf("long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_model(model_path)
        for texts in batches:
            yield texts.map(lambda text: count_tokens(model, text, chunk_chars, overlap))

    return counts(F.coalesce(text, F.lit("")))
