"""Words of Arrow text columns as flat NumPy arrays.

A word is a maximal run of bytes that are letters, digits or part of a
non-ASCII character. Letters A-Z count as a-z.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time, so that memory per byte stays small for long texts.
BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1


class Words(NamedTuple):
    """Per word: byte positions in ``data``, 64-bit hash and index of its text."""

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    text: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and the bounds of each text in them; a null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them serves as a hash."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def distinct(x: np.ndarray) -> np.ndarray:
    """Sorted distinct values, by sorting: several times faster on long integer arrays than hashing them."""
    x = np.sort(x)
    return x[np.concatenate([np.ones(min(1, len(x)), bool), x[1:] != x[:-1]])]


def powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def words(column: pa.Array) -> Words:
    """Find and hash the words of every text; none crosses from one text to the next."""
    data, bounds = text_bytes(column)
    codes = np.arange(256)
    lower = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    part = (codes >= 128) | np.isin(lower, [*range(48, 58), *range(97, 123)])
    value = mixed(lower.astype(np.uint64) + np.uint64(1))
    up, down = powers(BLOCK, _BASE), powers(BLOCK, pow(_BASE, -1, 1 << 64))

    inside = part[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[firsts] = inside[firsts]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[firsts[1:] - 1] = inside[firsts[1:] - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1

    hashes = np.zeros(len(start), np.uint64)
    at = 0
    while at < len(start):
        stop = max(at + 1, int(np.searchsorted(end, start[at] + BLOCK, "right")))
        a, b = int(start[at]), int(end[stop - 1])
        if b - a > len(up):
            up, down = powers(b - a, _BASE), powers(b - a, pow(_BASE, -1, 1 << 64))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(value[data[a:b]] * up[: b - a])])
        s, e = start[at:stop] - a, end[at:stop] - a
        hashes[at:stop] = (sums[e] - sums[s]) * down[s]
        at = stop
    return Words(data, bounds, start, end, mixed(hashes), np.searchsorted(bounds, start, "right") - 1)


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 4 * BLOCK):
    """Cut a batch into runs of rows whose texts hold about ``most_bytes``; a longer text stays whole."""
    sizes = batch[column].cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset : sizes.offset + len(sizes) + 1]
    at = 0
    while at < len(batch):
        stop = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most_bytes, "right")) - 1)
        yield batch.slice(at, stop - at)
        at = stop
