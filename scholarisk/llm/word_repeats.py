"""Remove word passages that an earlier document already has, by level-wise doubling.

A window can only repeat if the shorter windows inside it repeat.  So the corpus
is first asked about windows of half the length, and only windows at places where
those repeat are extended to twice that length and asked about again.  Of the
short windows in each long one, the one with the smallest hash stands for all:
equal long windows choose the same one, and a quarter of the windows is sent.
Doubling ends at the wanted length: all words of a longer repeated passage lie in
repeated windows of that length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarisk.llm.exchange import Slice, answers_in_order, ask, bucket_count, pack, questions, reply
from scholarisk.llm.words import Words, find_words, mix, whole_windows, window_hashes

WINDOW_WORDS = 13

_ASKED = "slice long, bucket long, keys binary, many binary"
_EXTENDED = "slice long, bucket long, keys binary, first binary"
_RESULT = "doc_id long, n_words long, n_removed long, kept string"


class _Windows:
    """All windows of a slice: where they start, their full hash and the half-length window that stands for them."""

    def __init__(self, part: Slice, size: int) -> None:
        self.words: Words = find_words(part.texts)
        hashes = self.words.hashes()
        self.start = np.flatnonzero(whole_windows(self.words.first, size))
        self.row = self.words.row
        half = -(-size // 2)
        shorter = window_hashes(hashes, half)
        least = shorter[:max(0, len(hashes) - size + 1)].copy()
        place = np.arange(len(least))
        for i in range(1, size - half + 1):
            smaller = np.flatnonzero(shorter[i:i + len(least)] < least)
            least[smaller] = shorter[smaller + i]
            place[smaller] = smaller + i
        self.sign = mix(least[self.start])  # least values crowd at the low end; buckets need even keys
        self.place = place[self.start]  # of the half-length window
        self.full = window_hashes(hashes, size, seed=1)[self.start]


def _halves(size: int, buckets: int):
    def find(part: Slice, _) -> pa.Table:
        windows = _Windows(part, size)
        _, one = np.unique(windows.place, return_index=True)  # neighbours share the same half-length window
        keys, counts = np.unique(windows.sign[one], return_counts=True)
        return questions(part.number, keys, {"many": (counts > 1).astype(np.uint8)}, buckets)

    return find


def _is_shared(slices: np.ndarray, keys: np.ndarray, many: np.ndarray) -> np.ndarray:
    _, entry, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return (counts + np.bincount(entry, many))[entry] > 1


def repeated_halves(packed: DataFrame, size: int, buckets: int) -> DataFrame:
    """Answers for every slice: which of its half-length windows occur at two places or more in the corpus."""
    return reply(ask(packed, None, _halves(size, buckets), _ASKED), {"many": np.uint8}, _is_shared)


def _survivors(part: Slice, windows: _Windows, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the windows left, their distinct hashes and the smallest id of a row that has each."""
    left = np.flatnonzero(shared[np.searchsorted(np.unique(windows.sign), windows.sign)]) if len(windows.sign) else windows.start[:0]
    keys, entry = np.unique(windows.full[left], return_inverse=True)
    first = np.full(len(keys), np.iinfo(np.int64).max)
    np.minimum.at(first, entry, part.order[windows.row[windows.start[left]]])
    return left, keys, first


def _doubled(size: int, buckets: int):
    def find(part: Slice, replies: pa.Table) -> pa.Table:
        _, keys, first = _survivors(part, _Windows(part, size), answers_in_order(replies) > 0)
        return questions(part.number, keys, {"first": first}, buckets)

    return find


def _has_earlier(slices: np.ndarray, keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    _, entry = np.unique(keys, return_inverse=True)
    least = np.full(len(keys), np.iinfo(np.int64).max)
    np.minimum.at(least, entry, first)
    return least[entry] < first


def _cut(size: int):
    def find(part: Slice, replies: pa.Table) -> pa.Table:
        windows = _Windows(part, size)
        words = windows.words
        halves, fulls = replies.filter(pc.field("level") == 1), replies.filter(pc.field("level") == 2)
        left, keys, first = _survivors(part, windows, answers_in_order(halves) > 0)
        entry = np.searchsorted(keys, windows.full[left])
        at = windows.start[left]
        earlier = (answers_in_order(fulls) > 0)[entry] | (first[entry] < part.order[windows.row[at]])
        cover = np.zeros(len(words.start) + 1, np.int64)
        np.add.at(cover, at[earlier], 1)
        np.add.at(cover, at[earlier] + size, -1)
        keep = np.cumsum(cover)[:-1] == 0
        data, kept = words.data.tobytes(), []
        for a, b in zip(words.first[:-1], words.first[1:]):
            chosen = np.flatnonzero(keep[a:b]) + a
            kept.append(b" ".join([data[s:e] for s, e in zip(words.start[chosen].tolist(), words.end[chosen].tolist())]))
        total = np.diff(words.first)
        stay = np.diff(np.concatenate(([0], np.cumsum(keep)))[words.first])
        return pa.table({"doc_id": part.ids, "n_words": total, "n_removed": total - stay, "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    return find


def remove_repeated_words(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``docs(doc_id, text, ...)``.

    A word is removed if it lies in a window of ``size`` words that also starts in
    a row with a smaller ``doc_id``; windows are judged on the texts as given.
    ``kept`` holds the other words with single spaces.  Null and empty texts have no
    words.  Rows without an id count as later than all others; rows with equal ids
    do not remove each other's words.  Other columns are ignored.
    """
    buckets = bucket_count(docs)
    packed = pack(docs)
    halves = repeated_halves(packed, size, buckets)
    fulls = reply(ask(packed, halves, _doubled(size, buckets), _EXTENDED), {"first": np.int64}, _has_earlier)
    both = halves.withColumn("level", F.lit(1)).unionByName(fulls.withColumn("level", F.lit(2)))
    return ask(packed, both, _cut(size), _RESULT)
