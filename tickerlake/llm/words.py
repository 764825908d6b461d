"""Words, lines and their hashes for a whole Arrow column of texts at once.

A word is a run of bytes other than space and tab to carriage return, which are single
bytes in UTF-8. All results are numpy arrays over one slice of the column, so a text costs
a few vector operations instead of a Python call per word. Equal byte strings get equal
64-bit hashes; unequal ones collide with a chance near 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    def of(base):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)
    return of(_BASE), of(_BASE_INVERSE)


@dataclass
class TextSlice:
    """Consecutive texts of a column: ``data[bounds[i]:bounds[i + 1]]`` is text ``i``."""
    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Byte starts and ends of all words, and where each text's words begin (n + 1)."""
        solid = np.zeros(len(self.data) + 2, bool)
        solid[1:-1] = ~SPACE[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.bounds] = True
        starts = np.flatnonzero(solid[1:] & (~solid[:-1] | edge))
        ends = np.flatnonzero(solid[:-1] & (~solid[1:] | edge))
        return starts, ends, np.searchsorted(starts, self.bounds)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range."""
        size = max(SLICE_BYTES, 1 << int(len(self.data)).bit_length())
        up, down = _powers(size)
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * up[:len(self.data)], out=total[1:])
        return mix((total[ends] - total[starts]) * down[np.minimum(starts, size - 1)])


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of about ``slice_bytes``; nulls count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1
        end = min(max(end, row + 1), n)
        yield TextSlice(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def windows(hashes: np.ndarray, firsts: np.ndarray, size: int, short: bool = False
            ) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` words within a text: (index of the first word, hash).

    With ``short``, a text of fewer words gives one run of all its words.
    """
    n = len(hashes)
    counts = np.diff(firsts)
    left = np.repeat(firsts[1:], counts) - np.arange(n)
    whole = left >= size
    if short:
        whole[firsts[:-1][(counts > 0) & (counts < size)]] = True
    at = np.flatnonzero(whole)
    total = np.zeros(len(at), np.uint64)
    for j in range(size):
        inside = left[at] > j
        total = total * _BASE + np.where(inside, hashes[np.minimum(at + j, n - 1)], np.uint64(j))
    return at, mix(total)
