"""Ask the whole corpus about keys found in slices of it.

Texts are packed into slices of bounded size.  A slice sends every distinct key
it holds once, whatever the number of its copies, to the bucket that the key falls
into.  The bucket sees what all slices hold of the key and sends each an answer.
So a key that a third of all documents share costs its bucket one entry for each
slice, and only keys and answers travel, not texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarisk.llm.words import SLICE_BYTES, slices

BUCKET_BYTES = 16 << 20  # text for each bucket of keys, about
LAST = np.iinfo(np.int64).max  # stands for the id of a row without one

_SLICE = "slice long, ids array<long>, size long, packed binary"
_ANSWER = "slice long, bucket long, answer binary"


@dataclass
class Slice:
    """Some rows of the corpus: their ids and texts."""

    number: int
    ids: pa.Array
    texts: pa.Array

    @property
    def order(self) -> np.ndarray:
        """The ids as integers; rows without an id come last."""
        return self.ids.fill_null(LAST).to_numpy(zero_copy_only=False)


def pack(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` as compressed slices, the same ones whenever a task is run again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, limit=SLICE_BYTES):
                sink = pa.BufferOutputStream()
                texts = pa.record_batch([pa.concat_arrays([part.column("text")])], ["text"])
                with pa.ipc.new_stream(sink, texts.schema) as writer:
                    writer.write_batch(texts)
                raw = sink.getvalue()
                ids = pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64()))
                packed = pa.compress(raw, codec="zstd", asbytes=True)
                yield pa.RecordBatch.from_arrays([pa.array([number]), ids, pa.array([raw.size]), pa.array([packed], pa.binary())],
                                                 ["slice", "ids", "size", "packed"])
                number += 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _SLICE)


def _unpack(table: pa.Table) -> Slice:
    raw = pa.decompress(table["packed"][0].as_buffer(), decompressed_size=table["size"][0].as_py(), codec="zstd")
    texts = pa.ipc.open_stream(raw).read_all()["text"].combine_chunks()
    return Slice(table["slice"][0].as_py(), table["ids"][0].values, texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts)


def bucket_count(docs: DataFrame) -> int:
    """Buckets for the keys of ``docs``, in proportion to its text."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(8, -(-total // BUCKET_BYTES))


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Sorted keys fall into buckets in ascending order."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def questions(number: int, keys: np.ndarray, facts: dict[str, np.ndarray], buckets: int) -> pa.Table:
    """One row for each bucket with its share of the sorted distinct ``keys`` and what goes with them."""
    at = np.searchsorted(bucket_of(keys, buckets), np.arange(buckets + 1))
    used = np.flatnonzero(np.diff(at))
    columns = {"slice": pa.array(np.full(len(used), number, np.int64)), "bucket": pa.array(used, pa.int64())}
    for name, values in {"keys": keys, **facts}.items():
        columns[name] = pa.array([pa.compress(values[at[b]:at[b + 1]].tobytes(), codec="zstd", asbytes=True) if name != "keys"
                                  else values[at[b]:at[b + 1]].tobytes() for b in used], pa.binary())
    return pa.table(columns)


def ask(packed: DataFrame, answers: DataFrame | None, find: Callable[[Slice, pa.Table | None], pa.Table], schema: str) -> DataFrame:
    """Run ``find`` on every slice, with the answers that it got so far."""
    if answers is None:
        return packed.groupBy("slice").applyInArrow(lambda table: find(_unpack(table), None), schema)
    return packed.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(
        lambda table, replies: find(_unpack(table), replies), schema)


def reply(asked: DataFrame, facts: dict[str, type], judge: Callable[..., np.ndarray]) -> DataFrame:
    """Answer every question of a bucket together.

    ``judge`` gets the number of the slice, the key and each fact of all entries
    and returns one byte for each.
    """

    def run(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k.as_buffer(), np.uint64) for k in table["keys"]]
        sizes = [len(k) for k in keys]
        values = []
        for name, kind in facts.items():
            width = np.dtype(kind).itemsize
            values.append(np.concatenate([np.frombuffer(pa.decompress(v.as_buffer(), decompressed_size=n * width, codec="zstd"), kind)
                                          for v, n in zip(table[name], sizes)]))
        verdicts = judge(np.repeat(table["slice"].to_numpy(), sizes), np.concatenate(keys), *values).astype(np.uint8)
        parts = np.split(verdicts, np.cumsum(sizes)[:-1])
        return pa.table({"slice": table["slice"], "bucket": table["bucket"], "answer": pa.array([p.tobytes() for p in parts], pa.binary())})

    return asked.groupBy("bucket").applyInArrow(run, _ANSWER)


def answers_in_order(table: pa.Table) -> np.ndarray:
    """The answers of all buckets end to end: aligned with the slice's sorted keys."""
    table = table.sort_by("bucket")
    return np.frombuffer(b"".join(a.as_py() for a in table["answer"]), np.uint8)
