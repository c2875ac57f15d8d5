"""Texts as numpy arrays: words, shingles and their hashes, a bounded slice at a time.

Every function works on the UTF-8 bytes of an Arrow string column, so the tasks
that call it make no Python object per text or word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
SLICE_ROWS = 4095
SET_BITS = 52

_INSIDE = np.ones(256, bool)
_INSIDE[[0x20, *range(0x09, 0x0E)]] = False
# A random number for each byte: upper-case letters share their lower-case one's, white space has 0.
_BYTE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_BYTE[~_INSIDE] = 0
_BASE = 0x9E3779B97F4A7C15
_PLACES = np.random.default_rng(21).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


@dataclass
class Slice:
    """Consecutive rows of a text column; text i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into slices of about ``most_bytes``; a longer text is a slice of its own.

    A null counts as an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + n + 1].astype(np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + most_bytes, side="right")) - 1
        last = min(max(last, first + 1), first + SLICE_ROWS, n)
        yield Slice(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and their inverses, at least n of each."""
    global _powers, _inverses
    if len(_powers) < n:
        size = 1 << (n - 1).bit_length()
        _powers = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, _BASE, np.uint64)])
        _inverses = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, pow(_BASE, -1, 1 << 64), np.uint64)])
    return _powers, _inverses


def word_hashes(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased, and for each text the number of its first word.

    Words are runs of bytes other than space, tab, line breaks, vertical tab and form feed.
    """
    data, offsets = part.data, part.offsets
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = _INSIDE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]  # a text's first word begins even right after another text's last
    edges = offsets[offsets < n]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    powers, inverses = _power_table(n + 1)
    weighed = _BYTE[data]
    weighed *= powers[:n]
    words = np.add.reduceat(weighed, starts) if len(starts) else np.zeros(0, np.uint64)
    return mix(words * inverses[starts]), np.searchsorted(starts, offsets)


def shingle_hashes(part: Slice, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, and for each text the number of its first run.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    words, firsts = word_hashes(part)
    counts = np.diff(firsts)
    per_text = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.r_[0, np.cumsum(per_text)]
    total = int(bounds[-1])
    if not total:
        return np.zeros(0, np.uint64), bounds
    at = np.arange(total) + np.repeat(firsts[:-1] - bounds[:-1], per_text)
    short = np.repeat(np.where(counts < width, counts, width), per_text)
    padded = np.r_[words, np.zeros(width, np.uint64)]
    out = short.astype(np.uint64) * _PLACES[63]
    for j in range(width):
        term = padded[at + j] * _PLACES[j]
        if (counts < width).any():
            term[short <= j] = 0
        out += term
    return mix(out), bounds


def shingle_sets(part: Slice, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles as sorted 52-bit numbers, and for each text the first one's place."""
    hashes, bounds = shingle_hashes(part, width)
    low = np.uint64(64 - SET_BITS)
    tagged = np.repeat(np.arange(len(part), dtype=np.uint64) << np.uint64(SET_BITS), np.diff(bounds))
    tagged |= hashes >> low
    tagged.sort()
    if len(tagged):
        tagged = tagged[np.r_[True, tagged[1:] != tagged[:-1]]]
    edges = np.searchsorted(tagged, np.arange(len(part) + 1, dtype=np.uint64) << np.uint64(SET_BITS))
    return tagged & np.uint64((1 << SET_BITS) - 1), edges


_ANY_BYTE = np.random.default_rng(22).integers(1, 2**63, 256, dtype=np.uint64)


def byte_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums that hash any stretch of bytes: data[i:j] has ``(sums[j] - sums[i]) * inverses[i]``."""
    powers, inverses = _power_table(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_ANY_BYTE[data] * powers[: len(data)], out=sums[1:])
    return sums, inverses
