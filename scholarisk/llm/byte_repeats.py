"""Remove long byte strings that already occur earlier, with a sparse distributed suffix array.

Only suffixes that begin at anchors (see ``byte_windows``) are sorted: every copy of
a window has its anchor at the same place.  The corpus is asked twice:

1. What surrounds each anchor elsewhere?  Mostly an anchor occurs once, or with the
   same surroundings everywhere; then all is known.
2. Anchors with differing surroundings go to a bucket with their text.  There the
   text after the anchors and the text before them, read backwards, are sorted by
   deep-shallow suffix sorting.  Two windows are equal if their anchors' common
   prefixes are long enough on both sides, which the sorted order shows for all
   windows at once.

An anchor with more than ``MOST_KINDS`` different surroundings would fill its bucket.
Its windows are sent one by one instead, each to a bucket of its own hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarisk.llm.byte_windows import ANCHOR_BYTES, ByteWindows, byte_windows
from scholarisk.llm.exchange import Slice, answers_in_order, ask, bucket_count, bucket_of, pack, questions, reply
from scholarisk.llm.suffix_sort import deep_shallow_sort
from scholarisk.llm.words import mix, text_bytes

WINDOW_BYTES = 100
MOST_KINDS = 1 << 15
_ALONE, _COPIED, _MIXED, _CROWDED = 0, 1, 2, 3

_ASKED = "slice long, bucket long, keys binary, around binary, kinds binary, first binary"
_SENT = "slice long, bucket long, items binary, text binary, size long"
_RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
_ITEM = np.dtype([("id", "<i8"), ("place", "<i8"), ("before", "<i2"), ("windows", "<i2")])


class _Runs:
    """The runs of a slice, and for each the earliest run in the slice with the same text."""

    def __init__(self, part: Slice, size: int) -> None:
        self.data, self.bounds = text_bytes(part.texts)
        self.windows: ByteWindows = byte_windows(self.data, self.bounds, size)
        w = self.windows
        self.id = part.order[np.searchsorted(self.bounds, w.first, "right") - 1]
        self.around = mix(w.full[w.first] * np.uint64(3) + w.full[w.last])
        self.order = np.lexsort((w.first, self.id, self.around, w.sign))
        sign, around = w.sign[self.order], self.around[self.order]
        self.new_key = np.concatenate(([True], sign[1:] != sign[:-1]))[:len(sign)]
        self.new_kind = self.new_key | np.concatenate(([True], around[1:] != around[:-1]))[:len(sign)]

    def keys(self) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Distinct anchors with one of their surroundings, the number of different ones and the first id."""
        at = np.flatnonzero(self.new_key)
        if not len(at):
            return self.windows.sign, {"around": self.around, "kinds": np.zeros(0, np.int32), "first": self.id}
        return self.windows.sign[self.order[at]], {
            "around": self.around[self.order[at]], "kinds": np.add.reduceat(self.new_kind.astype(np.int32), at).astype(np.int32),
            "first": np.minimum.reduceat(self.id[self.order], at)}


def _anchors(size: int, buckets: int):
    def find(part: Slice, _) -> pa.Table:
        keys, facts = _Runs(part, size).keys()
        return questions(part.number, keys, facts, buckets)

    return find


def _compare(most_kinds: int):
    def judge(slices: np.ndarray, keys: np.ndarray, around: np.ndarray, kinds: np.ndarray, first: np.ndarray) -> np.ndarray:
        order = np.lexsort((slices, first, keys))
        new = np.concatenate(([True], keys[order][1:] != keys[order][:-1]))
        at, group = np.flatnonzero(new), np.cumsum(new) - 1
        ordered = around[order]
        alike = np.minimum.reduceat(ordered, at) == np.maximum.reduceat(ordered, at)
        alike &= np.maximum.reduceat(kinds[order], at) == 1
        crowded = np.add.reduceat(kinds[order].astype(np.int64), at) > most_kinds
        out = np.empty(len(keys), np.uint8)
        out[order] = np.where(alike[group], np.where(new, _ALONE, _COPIED), np.where(crowded[group], _CROWDED, _MIXED))
        return out

    return judge


class _Open:
    """The windows of a slice that the first answers leave open, as items to send: runs, or single windows."""

    def __init__(self, part: Slice, runs: _Runs, verdicts: np.ndarray, buckets: int) -> None:
        w = runs.windows
        self.verdict = np.empty(len(w.first), np.uint8)
        self.verdict[runs.order] = verdicts[np.cumsum(runs.new_key) - 1] if len(w.first) else 0
        self.leads = np.zeros(len(w.first), bool)  # the earliest run of its kind in this slice
        self.leads[runs.order] = runs.new_kind
        mixed = np.flatnonzero(self.leads & (self.verdict == _MIXED))
        crowded = np.flatnonzero(self.leads & (self.verdict == _CROWDED))
        counts = (w.last - w.first + 1)[crowded]
        single = np.repeat(w.first[crowded] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        ids = np.repeat(runs.id[crowded], counts)
        by = np.lexsort((single, ids, w.full[single]))
        lead = np.concatenate(([True], w.full[single[by]][1:] != w.full[single[by]][:-1]))[:len(by)]
        self.repeated = single[by[~lead]]  # single windows that stand earlier in this slice
        single, ids = single[by[lead]], ids[by[lead]]
        first = np.concatenate([w.first[mixed], single])
        items = np.zeros(len(first), _ITEM)
        items["id"] = np.concatenate([runs.id[mixed], ids])
        items["place"] = np.concatenate([w.place[mixed], single])
        items["before"] = items["place"] - first
        items["windows"] = np.concatenate([(w.last - w.first + 1)[mixed], np.ones(len(single), np.int64)])
        bucket = bucket_of(np.concatenate([w.sign[mixed], w.full[single]]), buckets)
        order = np.argsort(bucket, kind="stable")
        self.items, self.first, self.bucket = items[order], first[order], bucket[order]


def _send(size: int, buckets: int):
    def find(part: Slice, replies: pa.Table) -> pa.Table:
        runs = _Runs(part, size)
        left = _Open(part, runs, answers_in_order(replies), buckets)
        at = np.searchsorted(left.bucket, np.arange(buckets + 1))
        rows: list[tuple] = []
        for b in np.flatnonzero(np.diff(at)):
            items, first = left.items[at[b]:at[b + 1]], left.first[at[b]:at[b + 1]]
            lengths = items["windows"].astype(np.int64) + size - 1
            spots = np.repeat(first - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            text = runs.data[spots].tobytes()
            rows.append((part.number, int(b), items.tobytes(), pa.compress(text, codec="zstd", asbytes=True), len(text)))
        columns = list(zip(*rows)) or [[]] * 5
        return pa.table({"slice": pa.array(columns[0], pa.int64()), "bucket": pa.array(columns[1], pa.int64()),
                         "items": pa.array(columns[2], pa.binary()), "text": pa.array(columns[3], pa.binary()),
                         "size": pa.array(columns[4], pa.int64())})

    return find


def earlier_windows(slices: np.ndarray, items: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    """For each window of each item, end to end, whether an equal one stands earlier."""
    span = size - ANCHOR_BYTES + 1
    n, windows, before = len(items), items["windows"].astype(np.int64), items["before"].astype(np.int64)
    lengths = windows + size - 1
    start = np.cumsum(lengths) - lengths

    def gather(offsets: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Bytes at the given steps from the anchors; zero beyond an item's own text."""
        reach = np.arange(len(offsets)) < limits[:, None]
        return np.where(reach, text[np.where(reach, (start + before)[:, None] + offsets, 0)], 0).astype(np.uint8)

    # Class numbers by common prefix: neighbours in sorted order are in one class if they share enough bytes.
    after, shared_after = deep_shallow_sort(gather(np.arange(size), lengths - before))
    ahead, shared_ahead = deep_shallow_sort(gather(-1 - np.arange(span - 1), before))
    rank_after, rank_ahead = np.empty(n, np.int64), np.empty(n, np.int64)
    rank_after[after] = rank_ahead[ahead] = np.arange(n)
    turn = np.lexsort((items["place"], slices, items["id"]))
    out = np.zeros(int(windows.sum()), np.uint8)
    place = np.cumsum(windows) - windows
    for offset in range(span):  # windows that begin this many bytes before their anchor
        members = turn[(offset <= before[turn]) & (offset > before[turn] - windows[turn])]
        if len(members) < 2:
            continue
        right = np.cumsum(shared_after < size - offset)[rank_after[members]]
        left = np.cumsum(shared_ahead < offset)[rank_ahead[members]]
        later = np.ones(len(members), bool)
        later[np.unique(right * (n + 1) + left, return_index=True)[1]] = False
        out[place[members[later]] + before[members[later]] - offset] = 1
    return out


def _sort_buckets(size: int):
    def run(table: pa.Table) -> pa.Table:
        items = [np.frombuffer(i.as_buffer(), _ITEM) for i in table["items"]]
        text = b"".join(pa.decompress(t.as_buffer(), decompressed_size=n.as_py(), codec="zstd", asbytes=True)
                        for t, n in zip(table["text"], table["size"]))
        found = earlier_windows(np.repeat(table["slice"].to_numpy(), [len(i) for i in items]), np.concatenate(items),
                                np.frombuffer(text, np.uint8), size)
        parts = np.split(found, np.cumsum([int(i["windows"].sum()) for i in items])[:-1])
        return pa.table({"slice": table["slice"], "bucket": table["bucket"], "answer": pa.array([p.tobytes() for p in parts], pa.binary())})

    return run


def _cut(size: int, buckets: int):
    def find(part: Slice, replies: pa.Table) -> pa.Table:
        runs = _Runs(part, size)
        w = runs.windows
        left = _Open(part, runs, answers_in_order(replies.filter(pc.field("level") == 1)), buckets)
        # Whole runs stand elsewhere earlier, or in this slice; single windows come from the second answers.
        change = np.zeros(len(runs.data) + 1, np.int64)
        whole = (left.verdict == _COPIED) | ~left.leads
        np.add.at(change, w.first[whole], 1)
        np.add.at(change, w.last[whole] + size, -1)
        counts = left.items["windows"].astype(np.int64)
        spots = np.repeat(left.first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        hit = np.concatenate([left.repeated, spots[answers_in_order(replies.filter(pc.field("level") == 2)) > 0]])
        np.add.at(change, hit, 1)
        np.add.at(change, hit + size, -1)
        gone = np.cumsum(change)[:-1] > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        edges = runs.bounds[(runs.bounds > 0) & (runs.bounds < len(gone))]
        begins[edges] = gone[edges]
        removed, spans = (np.diff(np.concatenate(([0], np.cumsum(x)))[runs.bounds]) for x in (gone, begins))
        kept = [runs.data[a:b][~gone[a:b]].tobytes() for a, b in zip(runs.bounds[:-1], runs.bounds[1:])]
        return pa.table({"doc_id": part.ids, "n_bytes": np.diff(runs.bounds), "n_removed": removed, "n_spans": spans,
                         "kept": pa.array(kept, pa.binary())})

    return find


def remove_repeated_bytes(docs: DataFrame, size: int = WINDOW_BYTES, most_kinds: int = MOST_KINDS) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs(doc_id, text, ...)``.

    A byte of the UTF-8 text is removed if a string of ``size`` bytes covers it that
    also starts earlier: in a row with a smaller ``doc_id`` or before it in the same
    text.  Strings are judged on the texts as given and never cross texts.  ``kept``
    holds the other bytes.  Null and empty texts have none.  Rows without an id come
    last; rows with equal ids follow each other in the order of the table.  Other
    columns are ignored.
    """
    buckets = bucket_count(docs)
    packed = pack(docs)
    anchors = reply(ask(packed, None, _anchors(size, buckets), _ASKED),
                    {"around": np.uint64, "kinds": np.int32, "first": np.int64}, _compare(most_kinds))
    sorted_windows = ask(packed, anchors, _send(size, buckets), _SENT).groupBy("bucket").applyInArrow(
        _sort_buckets(size), "slice long, bucket long, answer binary")
    both = anchors.withColumn("level", F.lit(1)).unionByName(sorted_windows.withColumn("level", F.lit(2)))
    return ask(packed, both, _cut(size, buckets), _RESULT)
