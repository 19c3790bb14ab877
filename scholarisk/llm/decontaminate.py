"""Find benchmark items inside documents by size-partitioned MinHash containment search.

MinHash compares sets of similar size well and a short item with a long document
badly.  So items are partitioned by size, and for every size class documents are
cut into overlapping windows that hold any item of the class whole but are little
longer.  A window and an item that share their smallest shingle under any of
``HASHES`` orders are a candidate; with an item's shingles present in a window,
the chance to miss it is below one in a million.  Each candidate is then checked
exactly: the share of the item's shingles that occur in the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarisk.llm.rows import numbered
from scholarisk.llm.words import find_words, slices, whole_windows, window_hashes

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
HASHES = 48
BLOCK_CHARS = 16 << 20  # item text that is searched for in one pass over the documents

_ORDERS = np.random.default_rng(3).integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(column: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashed word shingles of all texts end to end, and where each text's shingles begin.

    Case and punctuation do not count.
    """
    words = find_words(column, letters_only=True)
    ok = whole_windows(words.first, size)
    before = np.concatenate(([0], np.cumsum(ok)))
    return window_hashes(words.hashes(fold_case=True), size)[ok], before[np.minimum(words.first, len(ok))]


class ItemIndex:
    """Items by size class, with their smallest shingles under every order."""

    def __init__(self, ids: list, texts: list[str | None], size: int, containment: float) -> None:
        self.ids, self.size, self.containment = ids, size, containment
        found, first = shingles(pa.array(texts, pa.string()), size)
        self.sets = [np.unique(found[a:b]) for a, b in zip(first[:-1], first[1:])]
        self.classes: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        counts = np.array([len(s) for s in self.sets])
        steps = np.where(counts > 0, 2 ** np.ceil(np.log2(np.maximum(counts, 1))), 0).astype(int)
        for most in sorted(set(steps[steps > 0].tolist())):
            members = np.flatnonzero(steps == most)
            self.classes[most] = []
            for order in _ORDERS:
                low = np.array([(self.sets[m] * order).min() for m in members])
                by = np.argsort(low, kind="stable")
                self.classes[most].append((low[by], members[by]))

    def search(self, column: pa.Array) -> tuple[list[int], list[int], list[float]]:
        """Row, item and containment of every item found in the texts."""
        found, first = shingles(column, self.size)
        pairs: set[tuple[int, int]] = set()
        if len(found):
            row = np.repeat(np.arange(len(first) - 1), np.diff(first))
            blocks = {most: self._blocks(first, most) for most in self.classes}
            for k, order in enumerate(_ORDERS):
                ranked = found * order
                for most, (starts, last) in blocks.items():
                    low = np.minimum.reduceat(ranked, starts)
                    window = low.copy()  # three blocks of half the size hold any item whole
                    for ahead in (1, 2):
                        near = np.flatnonzero(last[:-ahead] >= ahead)
                        window[near] = np.minimum(window[near], low[near + ahead])
                    values, members = self.classes[most][k]
                    a, b = np.searchsorted(values, window), np.searchsorted(values, window, "right")
                    for at in np.flatnonzero(b > a):
                        pairs.update((int(row[starts[at]]), int(m)) for m in members[a[at]:b[at]])
        out: tuple[list, list, list] = ([], [], [])
        have, at = None, -1
        for r, item in sorted(pairs):
            if r != at:
                have, at = np.unique(found[first[r]:first[r + 1]]), r
            share = np.isin(self.sets[item], have, assume_unique=True).mean()
            if share >= self.containment:
                for column_out, value in zip(out, (r, item, float(share))):
                    column_out.append(value)
        return out

    @staticmethod
    def _blocks(first: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts of blocks of half the size within each text, and how many blocks of the text follow."""
        step = max(1, -(-most // 2))
        counts = -(-np.diff(first) // step)
        begins = np.cumsum(counts) - counts
        within = np.arange(counts.sum()) - np.repeat(begins, counts)
        return np.repeat(first[:-1], counts) + within * step, np.repeat(counts, counts) - within - 1


def find_items(docs: DataFrame, items: DataFrame, shingle_words: int = SHINGLE_WORDS,
               containment: float = CONTAINMENT) -> DataFrame:
    """``doc_id, item_id, containment`` for every item found in a row of ``docs(doc_id, text, ...)``.

    ``containment`` is the share of the distinct shingles of an item of
    ``items(item_id, text)`` that occur in the document.  Items are sent to the
    tasks in blocks of bounded size, with one pass over the documents for each.
    Texts of fewer than ``shingle_words`` words, null and empty ones have no
    shingles: such items are never found and such documents contain none.
    Repeated rows each give their rows; other columns are ignored.
    """
    listed = items.select(F.col("item_id").cast("long"), "text").where("text is not null")
    chars = listed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS)
    schema = "doc_id long, item_id long, containment double"
    results = []
    for block in range(blocks):
        rows = listed.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        results.append(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _searcher([r[0] for r in rows], [r[1] for r in rows], shingle_words, containment), schema))
    if not results:
        return docs.sparkSession.createDataFrame([], schema)
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out


def _searcher(ids: list, texts: list[str], shingle_words: int, containment: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(ids, texts, shingle_words, containment)
        for batch in batches:
            for part in slices(batch):
                rows, members, shares = index.search(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(rows, pa.int64())),
                     pa.array([ids[m] for m in members], pa.int64()), pa.array(shares, pa.float64())],
                    ["doc_id", "item_id", "containment"])

    return run


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no item is found; a missing or repeated id makes no difference."""
    rows = numbered(docs)
    found = find_items(rows.select(F.col("_row").alias("doc_id"), "text"), items).select(F.col("doc_id").alias("_found")).distinct()
    return rows.join(found, F.col("_row") == F.col("_found"), "left_anti").select(*docs.columns)
