"""Vectorised access to the words of whole Arrow text columns.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return.  Texts are processed in slices of bounded size, so
a worker's memory does not depend on how many rows a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_MARK = np.ones(256, dtype=bool)  # everything but letters and digits; bytes beyond ASCII count as letters
_MARK[0x80:] = _MARK[0x30:0x3A] = _MARK[0x41:0x5B] = _MARK[0x61:0x7B] = False
_BASE = 0x9E3779B97F4A7C13  # odd, so powers have inverses modulo 2**64
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    h = values ^ (values >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and the n + 1 offsets of its rows; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text; one row at least."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < len(lengths):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


@dataclass
class Words:
    """Words of a text column: byte spans in ``data``, and the first word of each row."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # n + 1 positions: words first[i]:first[i + 1] belong to row i

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        if not len(self.start):
            return np.zeros(0, np.uint64)
        values = _BYTE_VALUES
        if fold_case:
            values = values.copy()
            values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
        n = len(self.data)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(values[self.data] * _powers(_BASE, n), out=total[1:])
        inverse = _powers(pow(_BASE, -1, 2**64), n)
        return mix((total[self.end] - total[self.start]) * inverse[self.start])


def find_words(column: pa.Array, letters_only: bool = False) -> Words:
    """The words of each text; with ``letters_only``, its runs of letters and digits instead."""
    data, bounds = text_bytes(column)
    n = len(data)
    inside = ~(_MARK if letters_only else _SPACE)[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < n)]  # a word never runs on into the next text
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(opens)
    return Words(data, start, np.flatnonzero(closes) + 1, np.searchsorted(start, bounds))


def window_hashes(hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Order-dependent hash of every ``size`` consecutive values; shorter by size - 1."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    factor = np.uint64((0xC2B2AE3D27D4EB4F + 2 * seed) % 2**64 | 1)
    out = hashes[:count].copy()
    for i in range(1, size):
        out *= factor
        out += hashes[i:i + count]
    return mix(out)


def whole_windows(first: np.ndarray, size: int) -> np.ndarray:
    """Which windows of ``size`` consecutive words lie inside one row."""
    n = int(first[-1])
    ok = np.ones(max(0, n - size + 1), dtype=bool)
    for back in range(1, size):
        cut = first[1:-1] - back
        ok[cut[(cut >= 0) & (cut < len(ok))]] = False
    return ok
