"""Made-up texts for the corpus tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, size string, score string"


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(words))


def documents(spark, rows):
    """A documents table whose extra columns clash with names that the operators use."""
    return spark.createDataFrame([(i, t, "s", "x", None) for i, t in rows], SCHEMA).repartition(3)


def odd_rows(rng: random.Random) -> list[tuple[int, str | None]]:
    """Nulls, empty, tiny, periodic and very long texts, copies and shared passages."""
    shared, long = prose(rng, 40), prose(rng, 3000)
    texts = [None, "", " \t\n", "a", "é" * 150, "ab " * 200, "ab " * 120, long, "x" + long, long, "\x00" * 120 + "\x00b" * 60]
    texts += [f"{prose(rng, rng.randint(0, 30))} {shared} {prose(rng, rng.randint(0, 30))}" for _ in range(12)]
    texts += [shared[rng.randint(0, 60):] for _ in range(5)]
    ids = rng.sample(range(1000), len(texts))
    return list(zip(ids, texts))
