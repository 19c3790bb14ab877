"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up the weights of a document's terms.  A factorization
machine also gives every pair of terms a weight, the product of two short
vectors, so it can learn that an insult beside the mention of a group weighs
more than either alone, even for pairs that it has not seen together.  Terms
are words without their punctuation, and the first letters of longer words, so
inflected forms share what they mean.  Only terms that toxic documents use clearly
more often take part, so long documents do not add up noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarisk.llm.labels import labelled_sample
from scholarisk.llm.words import Words, find_words, slices

TERMS = 1 << 18  # hashed terms; power of two
FACTORS = 4
STEMS = (4, 5, 6)  # bytes of a longer word that make up a term
MAX_LABELLED = 12_000  # labelled documents used for fitting
LEAST_EVIDENCE = 4.0  # standard deviations by which a term must be commoner in toxic documents


def terms(column: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed terms of each text, end to end, and where each text's terms begin.

    ``known`` marks the terms to look for; None stands for all.
    """
    words = find_words(column, letters_only=True)
    n, row, parts = len(words.first) - 1, words.row, []

    def add(rows: np.ndarray, hashes: np.ndarray) -> None:
        found = (hashes % np.uint64(TERMS)).astype(np.int64)
        if known is not None:
            hit = known[found]
            rows, found = rows[hit], found[hit]
        parts.append(rows * TERMS + found)

    add(row, words.hashes(fold_case=True))
    for size in STEMS:
        longer = words.end - words.start > size
        start = words.start[longer]
        add(row[longer], Words(words.data, start, start + size, words.first).hashes(fold_case=True) + np.uint64(size))
    found = np.unique(np.concatenate(parts))
    return found % TERMS, np.searchsorted(found // TERMS, np.arange(n + 1))


def telling_terms(found: list[np.ndarray], y: np.ndarray) -> np.ndarray:
    """Which terms occur in documents of label 1 clearly more often than chance would have it."""
    flat = np.concatenate(found)
    every = np.bincount(flat, minlength=TERMS)
    toxic = np.bincount(flat, np.repeat(y, [len(f) for f in found]), TERMS)
    share = y.mean()
    spread = np.sqrt(np.maximum(every * share * (1 - share), 1e-9))
    return (toxic >= 3) & (toxic - every * share >= LEAST_EVIDENCE * spread)


@dataclass
class FactorizationMachine:
    """``bias + sum of weights + sum over pairs of <factors, factors>`` over the terms of a document."""

    bias: float = 0.0
    weights: np.ndarray | None = None
    factors: np.ndarray | None = None
    known: np.ndarray | None = None

    def _sums(self, found: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The raw score and the summed factors of each document."""
        n = len(first) - 1
        raw, sums = np.full(n, self.bias), np.zeros((n, FACTORS))
        filled = np.flatnonzero(np.diff(first))
        if len(filled):
            at, v = first[filled], self.factors[found]
            sums[filled] = np.add.reduceat(v, at, axis=0)
            raw[filled] += np.add.reduceat(self.weights[found], at)
            raw[filled] += 0.5 * ((sums[filled] ** 2).sum(1) - np.add.reduceat((v * v).sum(1), at))
        return raw, sums

    def probability(self, found: np.ndarray, first: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._sums(found, first)[0], -30, 30)))

    def fit(self, found: list[np.ndarray], y: np.ndarray, epochs: int = 20, batch: int = 256,
            rate: float = 0.1, penalty: float = 1e-4) -> FactorizationMachine:
        """Adaptive gradient steps on the logistic loss, both labels weighing the same in total.

        Weights shrink towards zero by a fixed amount at every step.
        """
        self.known = telling_terms(found, y)
        found = [f[self.known[f]] for f in found]
        rng = np.random.default_rng(5)
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        cost = np.where(y > 0.5, 0.5 / share, 0.5 / (1 - share))
        self.weights = np.zeros(TERMS)
        self.factors = rng.normal(0, 0.01, (TERMS, FACTORS))
        seen_w, seen_v, seen_b = np.full(TERMS, 1e-4), np.full((TERMS, FACTORS), 1e-4), 1e-4
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(y)), max(1, len(y) // batch)):
                sizes = np.array([len(found[r]) for r in rows])
                flat, first = np.concatenate([found[r] for r in rows]), np.concatenate(([0], np.cumsum(sizes)))
                raw, sums = self._sums(flat, first)
                error = cost[rows] * (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - y[rows]) / len(rows)
                each = np.repeat(error, sizes)
                used, place = np.unique(flat, return_inverse=True)
                g = np.bincount(place, each, len(used))
                seen_w[used] += g * g
                step = rate / np.sqrt(seen_w[used])
                w = self.weights[used] - step * g
                self.weights[used] = np.sign(w) * np.maximum(np.abs(w) - step * penalty, 0)
                pull = each[:, None] * (np.repeat(sums, sizes, axis=0) - self.factors[flat])
                for k in range(FACTORS):
                    g = np.bincount(place, pull[:, k], len(used)) + penalty * self.factors[used, k]
                    seen_v[used, k] += g * g
                    self.factors[used, k] -= 0.1 * rate * g / np.sqrt(seen_v[used, k])
                seen_b += error.sum() ** 2
                self.bias -= rate * error.sum() / seen_b**0.5
        return self


def toxicity_scores(docs: DataFrame, labels: DataFrame, learn: Column, label: str = "toxic",
                    max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``doc_id, score`` for every row of ``docs(doc_id, text, ...)``; score is the chance of label 1.

    The machine is fitted on about ``max_labelled`` rows of
    ``labels(doc_id, <label>)`` for which ``learn`` holds.  Null and empty texts
    get the score of a text without terms.  Without labelled rows every score is
    0.5.  Repeated rows each get their score; other columns are ignored.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found, first = terms(part.column("text"))
                rows = [found[a:b].astype(np.int32).tobytes() for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), part.column("target")], ["x", "y"])

    rows = labelled_sample(docs, labels, label, learn, max_labelled).mapInArrow(features, "x binary, y double").toPandas()
    machine = None
    if len(rows):
        rows = rows.sort_values(["x", "y"])  # the fit does not depend on the order of arrival
        machine = FactorizationMachine().fit([np.frombuffer(x, np.int32) for x in rows["x"]], rows["y"].to_numpy())
        machine.weights, machine.factors = machine.weights.astype(np.float32), machine.factors.astype(np.float32)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = machine.probability(*terms(part.column("text"), machine.known)) if machine else np.full(part.num_rows, 0.5)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
