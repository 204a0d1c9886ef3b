"""Hashes of words and word sequences of a text, as numpy arrays.

A word's hash is a polynomial over its bytes, taken from running sums over the whole text, so the work
per word does not depend on Python. Words are runs of bytes other than ASCII white space.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BLOCK = 1 << 20


def _powers(base: int) -> np.ndarray:
    powers = np.full(BLOCK + 1, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


UP, DOWN = _powers(BASE), _powers(INVERSE)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of each word, in order."""
    if len(data) > BLOCK:
        # Cut before a space, so that memory for the running sums stays bounded.
        cuts = [0]
        while len(data) - cuts[-1] > BLOCK:
            piece = data[cuts[-1]:cuts[-1] + BLOCK]
            at = max(piece.rfind(space) for space in (b" ", b"\n", b"\t", b"\r", b"\x0b", b"\x0c"))
            if at <= 0:
                # One word longer than a block: hash all words one by one.
                return np.array([int(mixed(_long_word(word))) for word in data.split()], np.uint64)
            cuts.append(cuts[-1] + at)
        return np.concatenate([word_hashes(data[a:b]) for a, b in zip(cuts, [*cuts[1:], len(data)])])
    codes = np.frombuffer(data, np.uint8)
    space = np.concatenate([[True], IS_SPACE[codes], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTES[codes] * UP[:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * DOWN[starts])


def _long_word(word: bytes) -> np.uint64:
    total = np.uint64(0)
    for start in range(0, len(word), BLOCK):
        part = np.frombuffer(word[start:start + BLOCK], np.uint8)
        total += np.uint64((int((BYTES[part] * UP[:len(part)]).sum()) * pow(BASE, start, 2**64)) % 2**64)
    return total


def sequence_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` words; of fewer words, one hash of them all."""
    if not len(words):
        return words
    length = min(width, len(words))
    total = np.zeros(len(words) - length + 1, np.uint64)
    for at in range(length):
        total = total * np.uint64(BASE) + words[at:len(words) - length + 1 + at]
    return mixed(total + np.uint64(length))
