"""Words of Arrow text columns as 64-bit hashes, computed for whole batches with NumPy.

A word is a maximal run of bytes other than space and ``\\x09`` to ``\\x0D``. Texts are UTF-8, so
words never end inside a character. Equal words have equal hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed at a time; a longer text forms a block of its own.
BLOCK_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers_of(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, out=steps)


class Words(NamedTuple):
    """Words of a block of texts, in order: text ``i`` has words ``first[i]:first[i + 1]``."""

    first: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and the offset at which each begins (and the last ends)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset :][: len(texts) + 1]
    if texts.buffers()[2] is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def blocks(texts: pa.Array, most_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Slices of consecutive texts that hold at most ``most_bytes``, or one longer text."""
    _, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        end = int(np.searchsorted(offsets, offsets[at] + most_bytes, side="right")) - 1
        end = min(max(end, at + 1), len(texts))
        yield slice(at, end)
        at = end


def words(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts into words and hash each; ``lower`` maps A-Z to a-z first. Null has no words."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(np.zeros(len(offsets), np.int64), none.astype(np.uint64), none, none, data)
    inside = ~_SPACES[data]
    goes_on = np.zeros(len(data) + 1, dtype=bool)  # a word of the same text goes on over this edge
    goes_on[1:-1] = inside[1:] & inside[:-1]
    goes_on[offsets] = False
    starts = np.flatnonzero(inside & ~goes_on[:-1])
    ends = np.flatnonzero(inside & ~goes_on[1:]) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    back = _powers_of(pow(_BASE, -1, 2**64), len(data))
    hashes = mix((sums[ends] - sums[starts]) * back[starts])
    return Words(np.searchsorted(starts, offsets), hashes, starts, ends, data)


def sequences(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` consecutive words within one text, and where each begins."""
    n = len(found.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    runs = np.full(n, size, dtype=np.uint64)
    for i in range(size):
        runs = runs * np.uint64(_BASE) + found.hashes[i : i + n]
    ends = np.repeat(found.first[1:], np.diff(found.first))[:n]
    at = np.flatnonzero(np.arange(n) + size <= ends)
    return mix(runs[at]), at
