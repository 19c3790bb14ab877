"""Hashes of all byte windows of a text slice, and the runs of windows that share an anchor.

Every window of ``size`` bytes is anchored at the leftmost of its shorter windows
with the least hash.  Equal windows are anchored at the same place inside, so all
copies of a window can be found under its anchor's hash.  Neighbouring windows
mostly share their anchor: a run has about 35 windows of 100 bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from scholarisk.llm.words import _BYTE_VALUES, mix

ANCHOR_BYTES = 32
_FACTOR = 0x9E3779B97F4A7C15
_PIECE = 1 << 16  # positions hashed together, so intermediate arrays stay in the cache


def _joined(values: np.ndarray, size: int) -> np.ndarray:
    """Polynomial hash of every ``size`` consecutive values, by doubling."""
    out, width, at = None, 1, 0
    power = values
    count = len(values) - size + 1
    while True:
        if size & width:
            part = power[at:at + count]
            out = part.copy() if out is None else out * np.uint64(pow(_FACTOR, width, 2**64)) + part
            at += width
        width *= 2
        if width > size:
            return out
        half = width // 2
        power = power[:-half] * np.uint64(pow(_FACTOR, half, 2**64)) + power[half:]


def _least(values: np.ndarray, span: int) -> np.ndarray:
    """The least of every ``span`` consecutive values."""
    width = 1
    while 2 * width <= span:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:len(values) - (span - width)], values[span - width:]) if span > width else values


@dataclass
class ByteWindows:
    """Runs of windows, by their first and last window, and the hashes of all windows."""

    first: np.ndarray
    last: np.ndarray
    sign: np.ndarray  # hash of each run's anchor
    place: np.ndarray  # where each run's anchor begins
    full: np.ndarray  # hash of the window at each position


def byte_windows(data: np.ndarray, bounds: np.ndarray, size: int) -> ByteWindows:
    """The windows of ``size`` bytes that do not cross the ``bounds`` of texts.

    A run does not hold the same window twice: its copies would be anchored
    elsewhere.
    """
    n, span = len(data) - size + 1, size - ANCHOR_BYTES + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return ByteWindows(none, none, none.astype(np.uint64), none, none.astype(np.uint64))
    full, anchor, fresh = np.empty(n, np.uint64), np.empty(n, np.uint64), np.ones(n, bool)
    shorter = np.empty(n + span - 1, np.uint64)
    for at in range(0, n, _PIECE):
        stop = min(n, at + _PIECE)
        begin = max(0, at - 1)
        values = _BYTE_VALUES[data[begin:stop + size - 1]]
        short = mix(_joined(values, ANCHOR_BYTES))
        low = _least(short, span)
        shorter[begin:begin + len(short)] = short
        fresh[begin + 1:stop] = (short[:len(low) - 1] == low[:-1]) | (low[1:] < low[:-1])
        anchor[at:stop] = low[at - begin:]
        full[at:stop] = mix(_joined(values, size))[at - begin:]
    whole = np.ones(n + 1, bool)
    whole[n] = False
    for back in range(1, size):  # the last windows of a text would run into the next
        cut = bounds[1:-1] - back
        whole[cut[(cut >= 0) & (cut < n)]] = False
    first = np.flatnonzero(whole[:n] & (fresh | ~np.concatenate(([False], whole[:n - 1]))))
    last = np.flatnonzero(whole[:n] & (np.concatenate((fresh[1:], [True])) | ~whole[1:]))
    place = np.empty(len(first), np.int64)
    for at in range(0, len(first), _PIECE):  # the leftmost of the least
        runs = first[at:at + _PIECE]
        place[at:at + _PIECE] = runs + shorter[runs[:, None] + np.arange(span)].argmin(axis=1)
    # Least hashes crowd at the low end; mixed again, they spread evenly over buckets.
    return ByteWindows(first, last, mix(anchor[first]), place, full)
