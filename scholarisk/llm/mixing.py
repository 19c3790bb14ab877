"""Mix sources to target weights with a low-discrepancy schedule of equal-token blocks.

Each source's documents are laid end to end in a shuffled order and cut into
blocks of equal token count.  The mix is a row of slots.  Slot ``i`` takes the
golden-ratio point ``frac(i * phi)``; the source whose share of the cumulative
target weights holds the point fills the slot with its next block.  Any stretch
of the mix therefore holds the sources close to their target shares.  The n-th
slot of a source and its n-th block are joined.  A source whose target is larger
than its size starts over, up to twice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarisk.llm.rows import numbered
from scholarisk.session import checkpoint_dir

WEIGHTS = (5.0, 2.0, 1.0)  # of the sources in order of their names, repeating
TOTAL_SHARE = 1.5  # size of the mix as a share of all tokens
MAX_REPEATS = 2.0
BLOCK_TOKENS = 2048
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)  # 2**64 / phi
_SLOTS = 1 << 14  # slots that are ranked together
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_BUCKET_DOCS = 2048  # documents of one source that are laid out together, about


def word_count(text: Column) -> Column:
    """Number of runs of bytes other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def share_targets(sizes: np.ndarray, weights: np.ndarray, total: float, most: float) -> np.ndarray:
    """Split ``total`` by weight, none above ``most`` times its size; the excess goes to the others."""
    targets, free = np.zeros(len(sizes)), sizes > 0
    while free.any():
        left = total - targets[~free].sum()
        shares = left * weights / weights[free].sum()
        over = free & (shares > most * sizes)
        if not over.any():
            targets[free] = shares[free]
            break
        targets[over] = most * sizes[over]
        free &= ~over
    return targets


def source_plan(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                max_repeats: float = MAX_REPEATS) -> list[tuple[str | None, int, float]]:
    """(source, size, target) for each source; one row per source reaches the driver."""
    rows = [(r["source"], r["size"] or 0) for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()]
    rows.sort(key=lambda r: (r[0] is None, r[0] or ""))
    sizes = np.array([r[1] for r in rows], float)
    each = np.array([weights[i % len(weights)] for i in range(len(rows))])
    targets = share_targets(sizes, each, total_share * sizes.sum(), max_repeats)
    return [(name, size, float(t)) for (name, size), t in zip(rows, targets)]


def _schedule(sized: DataFrame, plan: list[tuple[str | None, int, float]], block_tokens: int) -> DataFrame:
    """``source_no, block, slot``: where in the mix each block of each source goes.

    The points leave a source a few slots short or over: surplus slots stay
    empty, and blocks without a slot go to the end.
    """
    spark = sized.sparkSession
    blocks = np.array([-(-round(t) // block_tokens) for _, _, t in plan], dtype=np.int64)
    slots = int(blocks.sum())
    bounds = np.cumsum(blocks) / max(slots, 1)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column("id").to_numpy()
            point = (slot.astype(np.uint64) * _GOLDEN >> np.uint64(11)).astype(float) / 2.0**53
            source = np.minimum(np.searchsorted(bounds, point, "right"), len(bounds) - 1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(source, pa.int64())], ["slot", "source_no"])

    drawn = spark.range(slots).mapInArrow(draw, "slot long, source_no long").withColumn(
        "part", F.floor(F.col("slot") / _SLOTS))
    earlier = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = drawn.groupBy("source_no", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "source_no", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = drawn.withColumn("rank", F.row_number().over(Window.partitionBy("source_no", "part").orderBy("slot"))).join(
        offsets, ["source_no", "part"]).select("source_no", (F.col("before") + F.col("rank") - 1).alias("block"), "slot")
    counts = F.array(*[F.lit(int(b)) for b in blocks])
    needed = (spark.range(slots).select(F.col("id").alias("at"))
              .mapInArrow(_numbered(np.cumsum(blocks)), "source_no long, block long"))
    return needed.join(ranked.where(F.col("block") < F.get(counts, F.col("source_no").cast("int"))),
                       ["source_no", "block"], "left").withColumn(
        "slot", F.coalesce("slot", F.lit(slots) + F.col("block")))


def _numbered(ends: np.ndarray):
    """Turn 0, 1, 2, ... into (source, block) pairs, source by source."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(0).to_numpy()
            source = np.searchsorted(ends, at, "right")
            block = at - np.concatenate(([0], ends))[source]
            yield pa.RecordBatch.from_arrays([pa.array(source, pa.int64()), pa.array(block, pa.int64())], ["source_no", "block"])

    return run


def _laid_out(sized: DataFrame, names: Column) -> DataFrame:
    """Each document's first token in its source's shuffled stream, without one task per source."""
    shuffled = sized.withColumn("source_no", F.array_position(names, F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))) - 1)
    buckets = max(1, sized.count() // _BUCKET_DOCS)
    shuffled = shuffled.withColumn("order", F.xxhash64("doc_id", "size", F.lit("mix"))).withColumn(
        "bucket", F.pmod("order", F.lit(buckets)))
    before = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shuffled.groupBy("source_no", "bucket").agg(F.sum("size").alias("n")).select(
        "source_no", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("source_no", "bucket").orderBy("order", "doc_id", "row").rowsBetween(Window.unboundedPreceding, -1)
    return shuffled.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        offsets, ["source_no", "bucket"]).withColumn("first", F.col("offset") + F.col("inside"))


def _use(sized: DataFrame, weights: tuple[float, ...], total_share: float, max_repeats: float, block_tokens: int) -> tuple[DataFrame, DataFrame] | None:
    """``sized(doc_id, source, size, row)`` with the targets, and the pieces that fill the mix; None without rows.

    A piece is a run of ``words`` words of a row from word ``start`` on.  It stands
    ``place`` words into the ``slot``.
    """
    plan = source_plan(sized, weights, total_share, max_repeats)
    if not plan:
        return None
    names = F.array(*[F.lit("" if name is None else "=" + name) for name, _, _ in plan])
    number = F.col("source_no").cast("int")
    rows = _laid_out(sized, names).withColumns({
        "source_size": F.get(F.array(*[F.lit(int(s)).cast("long") for _, s, _ in plan]), number),
        "target": F.get(F.array(*[F.lit(t) for _, _, t in plan]), number)})
    passes = F.explode(F.sequence(F.lit(0), F.lit(int(np.ceil(max_repeats)) - 1)))
    begin = F.col("first") + F.col("pass") * F.col("source_size")
    end = F.least(begin + F.col("size"), F.round("target").cast("long"))
    here = F.greatest("begin", F.col("block") * block_tokens)
    pieces = (rows.where("size > 0").select("row", "source_no", "first", "size", "source_size", "target", passes.alias("pass"))
              .select("row", "source_no", begin.alias("begin"), end.alias("end")).where("begin < end")
              .select("*", F.explode(F.sequence(F.floor(F.col("begin") / block_tokens),
                                                F.floor((F.col("end") - 1) / block_tokens))).alias("block"))
              .select("row", "source_no", "block", (here - F.col("begin")).alias("start"), (here - F.col("block") * block_tokens).alias("place"),
                      (F.least("end", (F.col("block") + 1) * block_tokens) - here).alias("words")))
    return rows, pieces.join(_schedule(sized, plan, block_tokens), ["source_no", "block"])


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                max_repeats: float = MAX_REPEATS, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """How the mix uses every row of ``docs(doc_id, text, source, ...)``.

    Returns ``doc_id, source, size, source_size, target, taken, slots``: the
    row's words, its source's words and target, the words that the mix takes from
    the row, repeats counted, and the slots that hold them in ascending order.
    Sources follow each other by code point with null last, and get ``weights``
    in turn.  Null and empty texts have no words and are not taken.  Repeated
    rows count each on its own; other columns are ignored.  Reruns agree.
    """
    checkpoint_dir(docs.sparkSession)
    sized = docs.select(F.col("doc_id").cast("long"), "source", word_count(F.col("text")).alias("size")).withColumn(
        "row", F.monotonically_increasing_id()).checkpoint()
    mix = _use(sized, weights, total_share, max_repeats, block_tokens)
    if not mix:
        return sized.select("doc_id", "source", "size", F.lit(0).cast("long").alias("source_size"), F.lit(0.0).alias("target"),
                            F.lit(0).cast("long").alias("taken"), F.array().cast("array<long>").alias("slots"))
    rows, pieces = mix
    used = pieces.groupBy(F.col("row").alias("used")).agg(F.sum("words").alias("taken"), F.sort_array(F.collect_list("slot")).alias("slots"))
    return rows.join(used, F.col("row") == F.col("used"), "left").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
        F.coalesce("slots", F.array().cast("array<long>")).alias("slots"))


def words_of(text: str, start: int, words: int) -> str:
    """A run of words with the white space after them; the first piece keeps the white space before it."""
    firsts = [m.start() for m in _WORD.finditer(text)]
    firsts[0] = 0
    return text[firsts[start]:firsts[start + words] if start + words < len(firsts) else None]


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                    max_repeats: float = MAX_REPEATS, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """The mix itself: the rows of ``docs`` cut into pieces and repeated as their source's target asks.

    Read in the order of ``slot`` and ``place``, the pieces hold the sources in their
    target shares throughout.  Each piece has all columns of its row, with the piece in
    ``text`` and its length in ``n_chars``, if that column exists.  A row may fill
    several slots or none.  Missing and repeated ids make no difference; rows without
    words are not taken; older columns named ``slot`` and ``place`` are replaced.
    """
    stored = numbered(docs.drop("slot", "place"))
    names = [c for c in stored.columns if c != "_row"]
    sized = stored.select(F.col("_row").alias("doc_id"), "source", word_count(F.col("text")).alias("size"), F.col("_row").alias("row")).checkpoint()
    mix = _use(sized, weights, total_share, max_repeats, block_tokens)
    if not mix:
        return stored.select(*names, F.lit(0).cast("long").alias("slot"), F.lit(0).cast("long").alias("place"))
    used = mix[1].select(F.col("row").alias("_used"), "slot", "place", F.struct("start", "words").alias("_piece"))
    pieces = stored.join(used, F.col("_row") == F.col("_used")).select(*names, "slot", "place", "_piece")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            runs = batch.column("_piece").to_pylist()
            texts = [words_of(t.as_py(), **run) for t, run in zip(batch.column(at), runs)]
            yield batch.set_column(at, "text", pa.array(texts, pa.string())).drop_columns(["_piece"])

    out = pieces.mapInArrow(cut, pieces.drop("_piece").schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in names else out
