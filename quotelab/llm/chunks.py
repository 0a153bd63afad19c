"""Words and hashes of many texts at once, as NumPy arrays.

A batch of texts is one run of UTF-8 bytes, so words, word hashes and windows
of words come from a few array operations instead of a loop over words. Words
are maximal runs of bytes other than space and `\\t` to `\\r`.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

#: Texts are taken together up to this many bytes; a longer text stands alone.
CHUNK_BYTES = 2**19

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(0, 2**64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... n - 1, modulo 2 ** 64."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


class Chunk:
    """Some neighbouring texts of a batch: `data` holds their bytes, text i
    lies between bounds[i] and bounds[i + 1]. Hashes ignore the case of A-Z
    where `lower` is set."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, lower: bool):
        self.data = data
        self.bounds = bounds
        self.lower = lower

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def _edges(self) -> tuple[np.ndarray, np.ndarray]:
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~_SPACE[self.data]
        begins = inside[1:] & ~inside[:-1]
        ends = ~inside[1:] & inside[:-1]
        cut = self.bounds[1:-1]  # texts that touch are still different words
        cut = cut[(cut > 0) & (cut < len(self.data))]
        cut = cut[inside[cut] & inside[cut + 1]]
        begins[cut] = ends[cut] = True
        return np.flatnonzero(begins), np.flatnonzero(ends)

    @property
    def starts(self) -> np.ndarray:
        return self._edges[0]

    @property
    def ends(self) -> np.ndarray:
        return self._edges[1]

    @cached_property
    def text_of(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.searchsorted(self.bounds, self.starts, "right") - 1

    @cached_property
    def sums(self) -> np.ndarray:
        """Running sums from which the hash of any stretch follows."""
        data = _LOWER[self.data] if self.lower else self.data
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * _power(_BASE, len(data)), out=sums[1:])
        return sums

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of stretches of bytes."""
        return mixed((self.sums[ends] - self.sums[starts]) * _power(_INVERSE, len(self.sums))[starts])

    @cached_property
    def words(self) -> np.ndarray:
        return self.hashes(self.starts, self.ends)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every window of `size` words in one text."""
        n = len(self.words) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        first = np.flatnonzero(self.text_of[:n] == self.text_of[size - 1 :])
        found = np.zeros(len(first), np.uint64)
        for i in range(size):
            found = mixed(found * np.uint64(_BASE) + self.words[first + i])
        return first, found


def chunks(texts: pa.Array, lower: bool = False, most: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The texts of a batch in order, null as empty, about `most` bytes at a time."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield Chunk(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], lower)
        at = to
