"""Words, lines and their hashes as NumPy arrays over blocks of UTF-8 text.

Arrow hands a task its texts as one byte buffer with offsets. Splitting and
hashing work on that buffer directly, so their cost is a few array operations
per block of texts and not one Python call per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; a longer single text forms a block of its own.
BLOCK_BYTES = 2 << 20

_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n``, modulo 2^64."""
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is True inside the given inclusive byte ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


SPACED_WORD = ~byte_class((0x20, 0x20), (0x09, 0x0D))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


@dataclass
class TextBlock:
    """Consecutive texts: ``data[bounds[i]:bounds[i + 1]]`` is text ``first + i``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks of whole texts; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    n = len(column)
    if n == 0:
        return
    _, offsets, data = column.buffers()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(offsets, width)[column.offset : column.offset + n + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), n)
        yield TextBlock(first, raw[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


class SpanHashes:
    """64-bit hashes of any byte spans of one block, independent of position."""

    def __init__(self, data: np.ndarray):
        self._inverse = _powers(_STEP_INVERSE, len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * _powers(_STEP, len(data))[:-1], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])


def word_spans(block: TextBlock, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each maximal run of word bytes, and where each text's words begin.

    Words never cross from one text into the next. Text ``i`` has the words
    ``cuts[i]`` to ``cuts[i + 1]``.
    """
    if len(block.data) == 0:
        empty = np.zeros(0, np.int64)
        return empty, empty, np.zeros(len(block) + 1, np.int64)
    inside = is_word[block.data]
    joins = np.zeros(len(inside) + 1, bool)
    joins[1:-1] = inside[1:] & inside[:-1]
    joins[block.bounds] = False
    start = np.flatnonzero(inside & ~joins[:-1])
    end = np.flatnonzero(inside & ~joins[1:]) + 1
    return start, end, np.searchsorted(start, block.bounds)


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each position on (``len - width + 1`` values)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * np.uint64(_STEP) + hashes[k : k + n]
    return mix(total)


def repeated(keys: np.ndarray) -> np.ndarray:
    """True for each key that occurs at least twice."""
    order = np.argsort(keys)
    same = np.zeros(len(keys) + 1, bool)
    ranked = keys[order]
    same[1:-1] = ranked[1:] == ranked[:-1]
    out = np.zeros(len(keys), bool)
    out[order] = same[1:] | same[:-1]
    return out


def first_of_equal(keys: np.ndarray) -> np.ndarray:
    """True for the first occurrence of each key."""
    out = np.zeros(len(keys), bool)
    out[np.unique(keys, return_index=True)[1]] = True
    return out


def covered(flags: np.ndarray, width: int, length: int) -> np.ndarray:
    """True for positions inside any flagged window of ``width`` positions."""
    change = np.zeros(length + 1, np.int64)
    at = np.flatnonzero(flags)
    change[at] += 1
    np.subtract.at(change, np.minimum(at + width, length), 1)
    return np.cumsum(change[:-1]) > 0
