"""Words of whole texts as numpy arrays, for operators that run on Arrow batches.

A word is a run of bytes other than ASCII white space (space and 0x09-0x0D). Words are
identified by 64-bit hashes, so that a batch of texts becomes a few arrays instead of millions
of Python strings. Texts are taken in slices of a few MB, and hashed in blocks below that, so
memory does not follow the size of a batch; only a text longer than a slice is held whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
HASH_BLOCK = 1 << 18

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _letter_values(fold_case: bool) -> np.ndarray:
    letters = np.arange(256, dtype=np.uint64)
    if fold_case:
        letters[65:91] += np.uint64(32)
    return mix((letters + np.uint64(1)) * np.uint64(_BASE))


#: Value of each byte in a hash; in FOLDED_LETTERS, A-Z count as a-z.
LETTERS, FOLDED_LETTERS = _letter_values(False), _letter_values(True)


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        steps = np.full(length + 1, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


@dataclass
class TextSlice:
    """Consecutive texts of a column: their UTF-8 bytes and where each one starts."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of whole texts; a null reads as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    content = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(bounds, bounds[row] + slice_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield TextSlice(row, content[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row])
        row = end


@dataclass
class Words:
    """The words of a slice in text order: byte range, row within the slice, and hash."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray


def find_words(part: TextSlice, fold_case: bool = False, between: np.ndarray = IS_SPACE) -> Words:
    """All words of a slice. ``fold_case`` makes A-Z equal to a-z in the hashes.

    ``between`` marks the bytes that separate words.
    """
    inside = ~between[part.data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    firsts = part.bounds[:-1][part.bounds[:-1] < part.bounds[1:]]
    opens[firsts] = inside[firsts]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | opens[1:]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    rows = np.searchsorted(part.bounds, starts, side="right") - 1
    letters = FOLDED_LETTERS if fold_case else LETTERS
    return Words(starts, ends, rows, hash_ranges(part.data, starts, ends, letters))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                 letters: np.ndarray) -> np.ndarray:
    """Hash byte ranges as differences of one running polynomial sum per block."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + HASH_BLOCK, side="right")))
        length = int(ends[to - 1] - low)
        up, down = _powers(max(length, HASH_BLOCK))
        sums = np.zeros(length + 1, dtype=np.uint64)
        np.cumsum(letters[data[low:low + length]] * up[:length], out=sums[1:])
        begin = starts[at:to] - low
        hashes[at:to] = (sums[ends[at:to] - low] - sums[begin]) * down[begin]
        at = to
    return mix(hashes)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``size`` words within one text: index of its first word, and its hash."""
    count = len(words.hashes) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    first = np.flatnonzero(words.rows[:count] == words.rows[size - 1:])
    hashes = np.zeros(len(first), dtype=np.uint64)
    for step in range(size):
        hashes = mix(hashes * np.uint64(3) + words.hashes[first + step])
    return first, hashes


def per_row(rows: np.ndarray, count: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Count entries, or sum their weights, for each of ``count`` rows."""
    return np.bincount(rows, weights=weights, minlength=count)


def range_sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of an array over each text of a slice."""
    sums = np.zeros(len(flags) + 1, dtype=np.float64 if flags.dtype.kind == "f" else np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def row_keys(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One 64-bit key for each pair of row and hash."""
    return mix(hashes + rows.astype(np.uint64) * np.uint64(_BASE))
