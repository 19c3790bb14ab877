"""Align two tokenizers on the same texts: which ids of one cover the bytes of which ids of the other.

Every text is encoded by a byte-level BPE (A) and by a SentencePiece model (B).  The
tokens of both are merged like two sorted lists, for all documents of a slice in
lockstep: one vector holds each document's place in A, another its place in B.  A
step links the tokens at these places, cuts a group where both end, moves every
place on and drops the documents that are done.  Long documents enter as
several runs of tokens, so the number of steps does not depend on their length.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarisk.llm.pieces import load, read_model
from scholarisk.llm.words import slices
from scholarisk.session import scratch_path

RUN_TOKENS = 256  # tokens of A that one place in the vector goes through
ALIGNED_BYTES = 1 << 20  # text that is aligned at once, since its tokens and links take about 100 times the memory
COUNTED_BYTES = 16 << 20  # text whose linked pairs are counted together before the shuffle
# How byte-level models of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<int>, slice long"


def byte_model_path(folder: str | None = None) -> str:
    """The byte-level model in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@dataclass
class ByteModel:
    content: bytes
    encoding: tiktoken.Encoding
    surfaces: pa.Array  # bytes of each id

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; strings of special tokens are ordinary text."""
        try:
            return self.encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:  # its pattern gives up on very long white space
            slow = tokenizers.Tokenizer.from_buffer(self.content)
            slow.encode_special_tokens = True
            return np.array(slow.encode(text, add_special_tokens=False).ids, np.int64)


def _byte_characters() -> dict[str, int]:
    """The visible character that stands for each byte in the vocabulary: itself where printable, else from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


@functools.lru_cache(maxsize=2)
def load_bytes(content: bytes) -> ByteModel:
    """The model of a tokenizer file whose ids follow the order of its merges."""
    model, of = json.loads(content)["model"], _byte_characters()
    ranks = {bytes(of[c] for c in token): i for token, i in model["vocab"].items() if all(c in of for c in token)}
    surfaces = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        surfaces[i] = token
    return ByteModel(content, tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}),
                     pa.array(surfaces, pa.large_binary()))


@functools.lru_cache(maxsize=2)
def _numerals(size: int) -> pa.Array:
    """Every id in decimal, followed by a comma, then all by a bar, then all by a semicolon."""
    return pa.array([f"{i}{mark}" for mark in ",|;" for i in range(size)], pa.large_string())


def _spelled(table: pa.Array, entries: np.ndarray) -> tuple[np.ndarray, bytes]:
    """The chosen entries end to end, and where each begins."""
    joined = table.take(pa.array(entries))
    _, offsets, data = joined.buffers()
    return np.frombuffer(offsets, np.int64)[:len(entries) + 1], data.to_pybytes() if data else b""


def merge_in_lockstep(ends_a: np.ndarray, ends_b: np.ndarray, first_a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Link the tokens of documents that lie end to end and cover the same bytes.

    ``ends_a`` and ``ends_b`` are the end offsets of all tokens, ``first_a`` the first
    A token of each document.  Returns the linked tokens of A and of B, and the last
    tokens of A and of B in every group.
    """
    at_a = np.unique(np.concatenate((first_a[first_a < len(ends_a)], np.arange(0, len(ends_a), RUN_TOKENS))))
    stop = np.append(at_a[1:], len(ends_a))
    at_b = np.searchsorted(ends_b, np.where(at_a > 0, ends_a[at_a - 1], 0), "right")
    links_a, links_b, cuts_a, cuts_b = [at_a[:0]], [at_a[:0]], [at_a[:0]], [at_a[:0]]
    while len(at_a):
        links_a.append(at_a)
        links_b.append(at_b)
        end_a, end_b = ends_a[at_a], ends_b[at_b]
        both = end_a == end_b
        cuts_a.append(at_a[both])
        cuts_b.append(at_b[both])
        at_a, at_b = at_a + (end_a <= end_b), at_b + (end_b <= end_a)
        going = at_a < stop
        if not going.all():
            at_a, at_b, stop = at_a[going], at_b[going], stop[going]
    return np.concatenate(links_a), np.concatenate(links_b), np.sort(np.concatenate(cuts_a)), np.sort(np.concatenate(cuts_b))


def _joined(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64), np.concatenate(([0], np.cumsum([len(r) for r in rows]))).astype(np.int64)


def align_texts(texts: list[str], bytewise: ByteModel, pieces) -> dict[str, list | np.ndarray]:
    """Columns of ``align_tokenizers`` for some texts."""
    rows_a = [bytewise.encode(" " + t) if t else np.zeros(0, np.int64) for t in texts]
    rows_b = [np.frombuffer(pieces.encode(t), "<u4") for t in texts]
    starts = [_spelled(table, _joined(rows)[0]) for table, rows in ((bytewise.surfaces, rows_a), (pieces.surfaces, rows_b))]
    bounds = [offsets[_joined(rows)[1]] for (offsets, _), rows in zip(starts, (rows_a, rows_b))]
    for i, text in enumerate(texts):
        said = (" " + text).encode() if text else b""
        if any(data[at[i]:at[i + 1]] != said for (_, data), at in zip(starts, bounds)):
            rows_a[i] = rows_b[i] = np.zeros(0, np.int64)
    (a, first_a), (b, first_b) = _joined(rows_a), _joined(rows_b)
    sizes_a, sizes_b = (np.diff(np.frombuffer(s.buffers()[1], np.int64)) for s in (bytewise.surfaces, pieces.surfaces))
    links_a, links_b, cuts_a, cuts_b = merge_in_lockstep(np.cumsum(sizes_a[a]), np.cumsum(sizes_b[b]), first_a)

    # Spell the groups: each A token stands after all tokens of earlier groups, each B token after its group's A tokens.
    vocabulary = max(len(sizes_a), len(sizes_b))
    spelled = np.zeros(len(a) + len(b), np.int64)
    place_a = np.arange(len(a)) + np.concatenate(([0], cuts_b + 1))[np.searchsorted(cuts_a, np.arange(len(a)))]
    place_b = np.arange(len(b)) + np.concatenate((cuts_a + 1, [0]))[np.searchsorted(cuts_b, np.arange(len(b)))]
    last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    last_a[cuts_a], last_b[cuts_b] = vocabulary, 2 * vocabulary
    spelled[place_a], spelled[place_b] = a + last_a, b + last_b
    offsets, data = _spelled(_numerals(vocabulary), spelled)
    at = offsets[first_a + first_b]

    # Count the distinct linked pairs of each document.
    base = len(sizes_a) * len(sizes_b)
    row = np.searchsorted(first_a, links_a, "right") - 1
    found, times = np.unique(row * base + a[links_a] * len(sizes_b) + b[links_b], return_counts=True)
    pair = found % base
    return {
        "n_a": np.diff(first_a), "n_b": np.diff(first_b), "n_groups": np.diff(np.searchsorted(cuts_a, first_a)),
        "groups": [bytes(data[x:y - 1]).decode() if y > x else "" for x, y in zip(at, at[1:])],
        "pairs": (pair // len(sizes_b) << 32) + pair % len(sizes_b), "times": times,
        "first_pair": np.searchsorted(found, np.arange(len(texts) + 1) * base)}


def align_tokenizers(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """How both tokenizers cut every row of ``docs(doc_id, text, ...)``, the text taken with a space before it.

    Returns ``doc_id``, the numbers of tokens ``n_a`` and ``n_b`` and of groups
    ``n_groups``, the ``groups`` as ``a1,a2|b1;a3|b2,b3`` in decimal ids, the distinct
    linked ``pairs`` (the A id times 2**32 plus the B id) with how many ``times`` each
    occurs, and the ``slice`` that the row was read with.  A and B tokens are linked
    where their bytes overlap; a group ends where both end.  Null and empty texts, and
    texts that one model cannot give back, have no tokens and no groups.  Repeated rows
    each get their row; other columns are ignored.  The files are read on the driver.
    """
    byte_file, piece_file = read_model(byte_path), read_model(piece_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytewise, pieces = load_bytes(byte_file), load(piece_file)
        number, done = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for part in slices(batch, limit=ALIGNED_BYTES):
                texts = [t or "" for t in part.column("text").to_pylist()]
                found = align_texts(texts, bytewise, pieces)
                lists = [pa.ListArray.from_arrays(pa.array(found["first_pair"], pa.int32()), pa.array(found[c], kind))
                         for c, kind in (("pairs", pa.int64()), ("times", pa.int32()))]
                done += part.column("text").nbytes
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *[pa.array(found[c], pa.int64()) for c in ("n_a", "n_b", "n_groups")],
                     pa.array(found["groups"], pa.string()), *lists,
                     pa.array(np.full(len(texts), number + done // COUNTED_BYTES))],
                    ["doc_id", "n_a", "n_b", "n_groups", "groups", "pairs", "times", "slice"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _ALIGNED)


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Judge the links of each document by how common their id pairs are in all documents.

    Takes ``pairs``, ``times`` and ``slice`` of ``align_tokenizers`` away and adds
    ``n_links``, ``n_best`` (links whose pair is the most common one of its B id, ties
    included) and ``count_sum`` (over all links, how many links of the corpus have the
    same pair).  All other columns stay.

    The rows are first written to the shared folder.  Each slice then asks once for
    every pair that it holds, so what is shuffled are distinct pairs, not links.
    """
    spark = aligned.sparkSession
    path = scratch_path(spark, "aligned")
    aligned.write.parquet(path)
    stored = spark.read.parquet(path)
    asked = (stored.select("slice", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
             .groupBy("slice", F.col("link.pairs").alias("pair")).agg(F.sum("link.times").alias("n")))
    counts = asked.groupBy("pair").agg(F.sum("n").alias("count")).withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    highest = counts.groupBy(F.col("b").alias("of")).agg(F.max("count").alias("most"))
    judged = counts.join(highest, F.col("b") == F.col("of")).select(
        F.col("pair").alias("known"), "count", (F.col("count") == F.col("most")).alias("best"))
    answers = asked.join(judged, F.col("pair") == F.col("known")).select(F.col("slice").alias("asker"), "pair", "count", "best")
    kept = [f for f in stored.schema if f.name not in ("pairs", "times", "slice")]

    def judge(rows: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("pair")
        pairs, times = (rows[c].combine_chunks() for c in ("pairs", "times"))
        pairs, times = (c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in (pairs, times))
        ends = np.concatenate(([0], np.cumsum(pairs.value_lengths().to_numpy(zero_copy_only=False)))).astype(np.int64)
        at = np.searchsorted(known["pair"].to_numpy(), pairs.flatten().to_numpy())
        each = times.flatten().to_numpy().astype(np.int64)
        out = rows.select([f.name for f in kept])
        for name, values in (("n_links", each), ("n_best", each * known["best"].to_numpy()[at]), ("count_sum", each * known["count"].to_numpy()[at])):
            out = out.append_column(name, pa.array(np.diff(np.concatenate(([0], np.cumsum(values)))[ends]), pa.int64()))
        return out

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", n_links long, n_best long, count_sum long"
    return stored.groupBy("slice").cogroup(answers.groupBy("asker")).applyInArrow(judge, schema)
