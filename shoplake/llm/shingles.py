"""Word shingles of texts as 64-bit numbers, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from shoplake.llm.tables import utf8

WORDS = 5
# Bytes hashed at once; a longer text is hashed on its own.
BLOCK_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def scramble(x: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit numbers, so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of the hash base and of its inverse (modulo 2**64), as far as needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES)
            self.up, self.down = (np.cumprod(np.concatenate(
                [np.ones(1, np.uint64), np.full(size, b, np.uint64)])) for b in
                (_BASE, pow(_BASE, -1, 2 ** 64)))
        return self.up[:n], self.down[:n]


def word_hashes(data: np.ndarray, offsets: np.ndarray, powers: Powers, lower: bool = True
                ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (cut at white space), and word counts per text.

    Words that differ only in the case of A-Z are equal unless ``lower`` is off.
    """
    up, down = powers.upto(len(data) + 1)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[edges] = inside[1:-1][edges]
    ends[edges - 1] = inside[1:-1][edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    letters = _LOWER[data] if lower else data
    np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * up[:-1], out=total[1:])
    hashes = scramble((total[end] - total[start]) * down[start])
    return hashes, np.diff(np.searchsorted(start, offsets))


def shingle_sets(column: pa.Array, words: int = WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text.

    A text of fewer words is one shingle; a text without words has none.
    """
    data, offsets = utf8(column)
    powers, first = Powers(), 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        cut = offsets[first:last + 1]
        hashes, counts = word_hashes(data[cut[0]:cut[-1]], cut - cut[0], powers)
        padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
        joined = np.zeros(len(hashes), np.uint64)
        for k in range(words):
            joined = joined * np.uint64(0xD6E8FEB86659FD93) + padded[k:k + len(hashes)]
        joined = scramble(joined)
        at = 0
        for n in counts.tolist():
            if n >= words:
                yield np.unique(joined[at:at + n - words + 1])
            elif n:
                whole = np.uint64(n)
                for h in hashes[at:at + n]:
                    whole = scramble(np.array([whole ^ h]))[0]
                yield np.array([whole])
            else:
                yield hashes[:0]
            at += n
        first = last
