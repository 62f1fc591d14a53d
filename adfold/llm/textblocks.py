"""Array operations over the words and lines of many whole texts at once.

A ``TextBlock`` holds the UTF-8 bytes of some consecutive texts of an Arrow batch
as one numpy array. Words are runs of anything but the six ASCII white-space
characters. A run of bytes is hashed in constant time from prefix sums of a
polynomial, so equal words and lines get equal 64-bit numbers in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20  # texts are taken together up to this size; a longer one is a block of its own
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_U = np.uint64


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n + 1, _BASE, _U), np.full(n + 1, pow(_BASE, -1, 1 << 64), _U)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (a one-to-one scrambling of the bits)."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


class TextBlock:
    """``data`` has the bytes of all texts; text i is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds
        self.n = len(bounds) - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and the index of the first word of each text (one more at the end)."""
        inside = ~SPACE[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edge = self.bounds[1:-1]  # a word never runs on into the next text
        edge = edge[(edge > 0) & (edge < len(inside))]
        first[edge] = inside[edge]
        last[edge - 1] = inside[edge - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        return starts, ends, np.searchsorted(starts, self.bounds)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """A 64-bit number for each run of bytes, equal for equal runs."""
        n = len(self.data)
        up, down = _powers(1 << max(20, n.bit_length()))
        total = np.zeros(n + 1, _U)
        np.cumsum((LOWER[self.data] if lower else self.data).astype(_U) * up[:n] + up[:n], out=total[1:])
        return mix((total[ends] - total[starts]) * down[starts])

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return np.diff(total[self.bounds])


def blocks(texts: pa.Array) -> Iterator[TextBlock]:
    """The texts of an Arrow column in order, as blocks; a null is an empty text."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + BLOCK_BYTES, "right")) - 1)
        j = min(j, len(texts))
        yield TextBlock(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
        i = j


def owners(first: np.ndarray) -> np.ndarray:
    """The text of each word, from the index of each text's first word."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def ngrams(words: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A number for each n consecutive words of one text, and the index of their first word."""
    if len(words) < n:
        return np.zeros(0, _U), np.zeros(0, np.int64)
    at = np.flatnonzero(owner[:len(owner) - n + 1] == owner[n - 1:])
    h = words[at]
    for k in range(1, n):
        h = mix(h * _U(0x100000001B3) + words[at + k])
    return mix(h + _U(n)), at
