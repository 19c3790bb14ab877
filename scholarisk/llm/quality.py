"""Document quality from random-indexing word vectors and a small neural network.

Random indexing gives every word a fixed sparse vector of plus and minus ones.
A word's context vector is the sum of its neighbours' fixed vectors over the
whole corpus.  Words are hashed into a fixed number of rows, so the table of
context vectors has a fixed size however large the corpus.  A document is the
mean of its words' context vectors, the mean of their fixed vectors and the
lengths of both means (repetitive texts have long means).  A two-layer network
turns that into a score, and a temperature fitted on rows that the network has
not seen makes the scores usable as probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarisk.llm.labels import labelled_sample
from scholarisk.llm.words import Words, mix, slices, text_bytes

ROWS = 4096  # word rows; power of two
WIDTH = 32  # length of a word vector
BLOCKS = 64  # groups of word rows that are summed apart
MAX_LABELLED = 20_000  # labelled documents used for fitting

_LOWER, _UPPER, _DIGIT = 1, 2, 3
_CLASS = np.arange(256, dtype=np.uint8)  # every punctuation mark is a class of its own
_CLASS[[0x20, *range(0x09, 0x0E)]] = 0
_CLASS[0x61:0x7B] = _CLASS[0x80:] = _LOWER
_CLASS[0x41:0x5B] = _UPPER
_CLASS[0x30:0x3A] = _DIGIT


def word_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed row of each word part, and the first part of each text.

    A part is a run of letters, of capitals, of digits or of one punctuation
    mark.  Capitals and digits count by the length of their run alone.
    """
    data, bounds = text_bytes(column)
    kind = _CLASS[data]
    change = np.ones(len(data) + 1, bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[bounds] = True
    edges = np.flatnonzero(change)
    start, end = edges[:-1], edges[1:]
    real = kind[start] != 0
    start, end = start[real], end[real]
    first = np.searchsorted(start, bounds)
    hashes = Words(data, start, end, first).hashes()
    coarse = (kind[start] == _UPPER) | (kind[start] == _DIGIT)
    hashes[coarse] = mix((kind[start[coarse]] * np.uint64(8) + np.minimum(end - start, 4)[coarse]).astype(np.uint64))
    return (hashes % np.uint64(ROWS)).astype(np.int64), first


def fixed_vectors() -> np.ndarray:
    """One sparse vector for each word row: four entries of plus or minus a half."""
    rng = np.random.default_rng(7)
    out = np.zeros((ROWS, WIDTH), np.float32)
    places = rng.permuted(np.tile(np.arange(WIDTH), (ROWS, 1)), axis=1)[:, :4]
    np.put_along_axis(out, places, rng.choice(np.float32([-0.5, 0.5]), (ROWS, 4)), axis=1)
    return out


def context_vectors(docs: DataFrame) -> np.ndarray:
    """Each word row's sum of the fixed vectors of its neighbours in all of ``docs``, at unit length."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros((ROWS, WIDTH))
        fixed = fixed_vectors()
        places = np.argsort(fixed == 0, axis=1, kind="stable")[:, :4]
        signs = np.take_along_axis(fixed, places, axis=1)
        for batch in batches:
            for part in slices(batch):
                rows, first = word_rows(part.column("text"))
                same = np.ones(max(0, len(rows) - 1), bool)
                cut = first[1:-1] - 1
                same[cut[(cut >= 0) & (cut < len(same))]] = False
                left, right = rows[:-1][same], rows[1:][same]
                for a, b in ((left, right), (right, left)):
                    for k in range(4):
                        pairs += np.bincount(a * WIDTH + places[b, k], signs[b, k], ROWS * WIDTH).reshape(ROWS, WIDTH)
        for block, part in enumerate(np.split(pairs.astype(np.float32), BLOCKS)):
            yield pa.RecordBatch.from_pydict({"block": pa.array([block]), "sums": pa.array([part.tobytes()])})

    def add(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(p, np.float32).astype(np.float64) for p in parts["sums"])
        return pd.DataFrame({"block": [key[0]], "sums": [total.tobytes()]})

    sums = (docs.select("text").mapInArrow(count, "block long, sums binary")
            .groupBy("block").applyInPandas(add, "block long, sums binary").collect())
    table = np.zeros((BLOCKS, ROWS // BLOCKS * WIDTH))
    for row in sums:
        table[row["block"]] = np.frombuffer(row["sums"])
    table = table.reshape(ROWS, WIDTH)
    table = np.round(table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9), 5)
    return table.astype(np.float32)


def pool(column: pa.Array, context: np.ndarray, fixed: np.ndarray) -> np.ndarray:
    """One row of inputs for each text; zeros for a text without words."""
    rows, first = word_rows(column)
    filled = np.flatnonzero(np.diff(first))
    out = np.zeros((len(column), 2 * WIDTH + 3), np.float32)
    if not len(filled):
        return out
    sizes = np.diff(first)[filled, None]
    for at, table in ((0, context), (WIDTH, fixed)):
        means = np.add.reduceat(table[rows], first[filled], axis=0) / sizes
        out[filled, at:at + WIDTH] = means
        out[filled, 2 * WIDTH + (at > 0)] = np.linalg.norm(means, axis=1)
    out[filled, -1] = np.log1p(sizes[:, 0]) / 10
    return out


@dataclass
class Network:
    """One hidden layer and one output; ``temperature`` divides the output before the sigmoid."""

    hidden: int = 32
    temperature: float = 1.0
    weights: list[np.ndarray] = field(default_factory=list)

    def raw(self, x: np.ndarray) -> np.ndarray:
        centre, scale, w1, b1, w2, b2 = self.weights
        return np.maximum((x - centre) / scale @ w1 + b1, 0) @ w2 + b2

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(x.astype(np.float64)) / self.temperature, -30, 30)))

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 60, batch: int = 256, rate: float = 3e-3) -> Network:
        """Adam on the logistic loss; every fifth row is kept back to fit the temperature."""
        rng = np.random.default_rng(11)
        x = x.astype(np.float64)
        order = rng.permutation(len(x))
        back, use = order[::5], np.delete(order, np.s_[::5])
        if not len(use):
            use = back
        w = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], self.hidden)), np.zeros(self.hidden),
             rng.normal(0, (1 / self.hidden) ** 0.5, self.hidden), np.zeros(1)]
        scaling = [x[use].mean(axis=0), x[use].std(axis=0) + 1e-6]
        self.weights = scaling + w
        one, two, step = [np.zeros_like(a) for a in w], [np.zeros_like(a) for a in w], 0
        for epoch in range(epochs):
            speed = rate * (1 - epoch / epochs)
            for rows in np.array_split(rng.permutation(use), max(1, len(use) // batch)):
                z = (x[rows] - scaling[0]) / scaling[1]
                h = np.maximum(z @ w[0] + w[1], 0)
                error = (1 / (1 + np.exp(-np.clip(h @ w[2] + w[3], -30, 30))) - y[rows]) / len(rows)
                back_h = np.outer(error, w[2]) * (h > 0)
                step += 1
                for i, g in enumerate((z.T @ back_h + 1e-4 * w[0], back_h.sum(0), h.T @ error + 1e-4 * w[2], error.sum(keepdims=True))):
                    one[i] += 0.1 * (g - one[i])
                    two[i] += 0.001 * (g * g - two[i])
                    w[i] -= speed * one[i] / (1 - 0.9**step) / (np.sqrt(two[i] / (1 - 0.999**step)) + 1e-8)
        raw = self.raw(x[back])
        choices = np.geomspace(0.25, 8, 61)
        losses = [np.logaddexp(0, np.where(y[back] > 0.5, -raw, raw) / t).mean() for t in choices]
        self.temperature = float(choices[int(np.argmin(losses))])
        return self


@dataclass
class QualityModel:
    """Word vectors and the network that scores documents with them; ``network`` is None without training rows."""

    context: np.ndarray
    fixed: np.ndarray
    network: Network | None = None

    def score(self, column: pa.Array) -> np.ndarray:
        if self.network is None:
            return np.full(len(column), 0.5)
        return self.network.probability(pool(column, self.context, self.fixed))


def fit_quality(docs: DataFrame, labels: DataFrame, learn: Column, label: str = "quality",
                max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Word vectors from all texts, and a network from about ``max_labelled`` labelled rows where ``learn`` holds."""
    model = QualityModel(context_vectors(docs), fixed_vectors())

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                inputs = pool(part.column("text"), model.context, model.fixed)
                yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in inputs], pa.binary()), part.column("target")], ["x", "y"])

    rows = labelled_sample(docs, labels, label, learn, max_labelled).mapInArrow(features, "x binary, y double").toPandas()
    if len(rows):
        rows = rows.sort_values(["x", "y"])  # the fit does not depend on the order of arrival
        model.network = Network().fit(np.stack([np.frombuffer(x, np.float32) for x in rows["x"]]), rows["y"].to_numpy())
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, learn: Column, label: str = "quality",
                   max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``doc_id, score`` for every row of ``docs(doc_id, text, ...)``; score is the chance of label 1.

    The model learns from rows of ``labels(doc_id, <label>)`` for which ``learn``
    holds.  Null and empty texts get the score of a text without words.  Without
    labelled rows every score is 0.5.  Repeated rows each get their score; other
    columns are ignored.
    """
    model = fit_quality(docs, labels, learn, label, max_labelled)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = pa.array(model.score(part.column("text")), pa.float64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), found], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def keep_good_documents(docs: DataFrame, labels: DataFrame, learn: Column, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose quality score reaches ``threshold``."""
    model = fit_quality(docs, labels, learn)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield part.filter(pa.array(model.score(part.column("text")) >= threshold))

    return docs.mapInArrow(keep, docs.schema)
