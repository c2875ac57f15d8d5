"""Words of texts as numpy arrays, and their counts: no Python object per occurrence."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from murmuration.llm.text_arrays import Slice, byte_sums, mix, slices

PART_BYTES = 1 << 21

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Words:
    """Words of consecutive texts; word i is data[starts[i]:ends[i]], in row rows[i] of the column."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray

    def texts(self, some: np.ndarray) -> pa.Array:
        """The words with these numbers as an Arrow column."""
        return stretches(self.data, self.starts[some], self.ends[some])


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of all stretches, one stretch after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def stretches(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Stretches of UTF-8 bytes as an Arrow string column."""
    sizes = ends - starts
    offsets = np.r_[0, np.cumsum(sizes)].astype(np.int32)
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(data[ragged(starts, sizes)]))


def _parts(part: Slice, breaks: np.ndarray) -> Iterator[Slice]:
    """Cut a slice that is one long text before bytes that ``breaks`` marks; no part is much longer than a slice."""
    at, n = 0, len(part.data)
    while n - at > 2 * PART_BYTES:
        end = at + PART_BYTES
        while end < n and not (found := np.flatnonzero(breaks[part.data[end : end + PART_BYTES]])).size:
            end += PART_BYTES
        end = min(n, end + int(found[0])) if end < n else n
        yield Slice(part.first, part.data[at:end], np.array([0, end - at]))
        at = end
    if at:
        yield Slice(part.first, part.data[at:], np.array([0, n - at]))
    else:
        yield part


def words_of(column: pa.Array, inside, breaks: np.ndarray) -> Iterator[Words]:
    """The words of a text column, A-Z lower-cased, a bounded part at a time.

    ``inside`` tells from an array of bytes which belong to words. Long texts may be
    cut before any byte that ``breaks`` (by byte value) marks.
    """
    for whole in slices(column, PART_BYTES):
        for part in _parts(whole, breaks):
            data = _LOWER[part.data]
            within = np.r_[False, inside(data), False]
            begins = within[1:-1] & ~within[:-2]
            ends = within[1:-1] & ~within[2:]
            edges = part.offsets[1:-1]
            edges = edges[(edges > 0) & (edges < len(data))]
            begins[edges] |= within[1:-1][edges]  # a text's first word begins even right after another text's last
            ends[edges - 1] |= within[1:-1][edges - 1]
            starts, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
            sums, inverses = byte_sums(data)
            hashes = mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))
            rows = np.searchsorted(part.offsets, starts, "right") - 1 + part.first
            yield Words(data, starts, ends, rows, hashes)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each different key first stands, and how often it occurs."""
    _, first, counts = np.unique(keys, return_index=True, return_counts=True)
    return first, counts
