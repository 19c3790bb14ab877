"""SimHash near-duplicate groups by meet-in-the-middle ball hashing.

Two fingerprints at most ``2 r`` bits apart have a common variant within
``r`` bits of both.  So every fingerprint emits all its variants within half
the radius, rows are shuffled on the variant, and colliding fingerprints are
verified.  Emitting the ball over all 64 bits would take 2,081 rows for each
fingerprint at a radius of four.  Here the bits are cut into three parts: the
part with the most differences has at least a third of them, so the other two
parts together differ by at most two bits, and one changed bit on either side
meets in the middle.  That takes about 130 rows for each distinct fingerprint
and keys of 42 bits or more, and misses nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarisk.operators.components import connected_components
from scholarisk.llm.rows import numbered
from scholarisk.session import checkpoint_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
_SEED = 42
_PART_BITS = (21, 21, 22)
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bitwise majority of the 64-bit hashes of all word shingles; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    if len(words) > shingle_words:
        starts, ends = starts[:len(words) - shingle_words + 1], ends[shingle_words - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), _BLOCK):  # long texts: bounded memory
        hashes = np.array([digest(joined[a:b], _SEED) for a, b in zip(
            starts[at:at + _BLOCK].tolist(), ends[at:at + _BLOCK].tolist())], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fp`` with the 64-bit fingerprint as a signed long, for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fp long")


def _signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def _variants(max_bits: int) -> list[tuple[int, int]]:
    """(mask, change) pairs: each variant of a fingerprint is ``fp & mask ^ change``.

    The part left out is marked inside its own, emptied bits.
    """
    if max_bits > 5:
        raise ValueError("more than 5 differing bits would need a second changed bit")
    out, low = [], 0
    for part, width in enumerate(_PART_BITS):
        mask = (2**64 - 1) ^ ((2**width - 1) << low)
        tag = (part + 1) << low
        flips = [0, *(1 << b for b in range(64) if mask >> b & 1)] if max_bits > 1 else [0]
        out += [(_signed(mask), _signed(tag | flip)) for flip in flips]
        low += width
    return out


def _bucket_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints of one bucket that are connected within it.

    A breadth-first search: a fingerprint is compared with those not yet
    reached only, so a tight bucket takes few comparisons and gives one link
    for each member, not one for each pair.
    """
    out, rest = [], np.arange(len(values))
    while len(rest) > 1:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            at = frontier.pop()
            near = np.bitwise_count(values[rest] ^ values[at]) <= max_bits
            hit = rest[near]
            out += [(int(at), int(h)) for h in hit]
            frontier += hit.tolist()
            rest = rest[~near]
    return out


def _links(max_bits: int):
    def close(keys: np.ndarray, fps: np.ndarray, docs: np.ndarray) -> list[np.ndarray]:
        edges = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
        sizes = np.diff(edges)
        two = edges[:-1][sizes == 2]
        two = two[np.bitwise_count(fps[two] ^ fps[two + 1]) <= max_bits]
        found = [np.stack([docs[two], docs[two + 1]])]
        for start, size in zip(edges[:-1][sizes > 2], sizes[sizes > 2]):
            pairs = np.array(_bucket_links(fps[start:start + size], max_bits), np.int64).reshape(-1, 2)
            found.append(docs[start + pairs.T])
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            rows = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns)]
            if not len(rows[0]):
                continue
            cut = int(np.searchsorted(rows[0], rows[0][-1]))  # the last bucket may go on
            held = [r[cut:] for r in rows]
            yield links(*(r[:cut] for r in rows))
        yield links(*held)

    def links(keys: np.ndarray, fps: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
        bits = fps.view(np.uint64)  # bitwise_count takes the absolute value of signed numbers
        a, b = np.concatenate(close(keys, bits, docs), axis=1) if len(keys) else np.zeros((2, 0), np.int64)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return run


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs(doc_id, text, ...)``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``max_bits`` differing bits, itself included.  Null and empty texts have the
    fingerprint zero and are linked like others; rows without an id take no part
    in naming a group; repeated rows each get their row; other columns are
    ignored.
    """
    checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle_words).checkpoint()
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("doc")).where("doc is not null")
    table = F.array(*[F.struct(F.lit(m).alias("mask"), F.lit(c).alias("change")) for m, c in _variants(max_bits)])
    variants = (distinct.select("fp", "doc", F.explode(table).alias("v"))
                .select(F.col("fp").bitwiseAND(F.col("v.mask")).bitwiseXOR(F.col("v.change")).alias("key"), "fp", "doc"))
    links = (variants.repartition("key").sortWithinPartitions("key")
             .mapInArrow(_links(max_bits), "a long, b long"))
    groups = distinct.join(connected_components(links), F.col("doc") == F.col("node"), "left").select(
        F.col("fp").alias("group_fp"), F.coalesce("component", "doc").alias("component_id"))
    return marked.join(groups, F.col("fp") == F.col("group_fp"), "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` for each group: the one with the smallest id, of equal ids any.

    Rows are told apart by a number of their own, so copies without an id and repeated
    rows go as well.  Null and empty texts are copies of each other.
    """
    rows = numbered(docs)
    groups = simhash_groups(rows.select(F.col("_row").alias("doc_id"), "text"), shingle_words, max_bits)
    ids = rows.select("_row", F.struct(F.col("doc_id").isNull(), "doc_id", "_row").alias("_first"))
    kept = (groups.join(ids, F.col("doc_id") == F.col("_row")).groupBy("component_id").agg(F.min("_first").alias("_first"))
            .select(F.col("_first._row").alias("_kept")))
    return rows.join(kept, F.col("_row") == F.col("_kept")).select(*docs.columns)
