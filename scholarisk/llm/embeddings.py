"""Near-duplicate vectors by an exact metric range join.

Vectors are scaled to unit length, where a least cosine is a greatest distance.
Each belongs to the cell of its nearest pivot and also visits every other cell
that could hold a vector within reach: by the triangle inequality its distances
to the two pivots then differ by at most twice the reach, and its distance to the
other pivot exceeds that cell's radius by at most the reach.  Cells join on their
own; large ones in blocks of bounded size.  Blocks return link counts and a
spanning forest of their links instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarisk.operators.components import connected_components
from scholarisk.session import checkpoint_dir

LEAST_COSINE = 0.93
CELL_VECTORS = 4096  # vectors for each pivot, about
MOST_PIVOTS = 256
BLOCK_VECTORS = 1024  # vectors on either side of a block
_ROUNDING = 1e-6


def unit_rows(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length one, in double precision."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, vector`` of the rows that can link with others."""
    rows = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where("vec_id is not null and label is not null and size(vector) > 0").where(finite).where(
        F.exists("vector", lambda x: x != 0))


def _assign(pivots: np.ndarray, reach: float, radii: np.ndarray | None):
    """Give each vector its own cell, or with ``radii`` also the cells of lower number that it must visit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = np.diff(batch.column("vector").offsets.to_numpy())
            for width in np.unique(widths):
                part = batch.filter(pa.array(widths == width))
                near = np.zeros((part.num_rows, 1))  # vectors of another length than the pivots: one cell
                if width == pivots.shape[1]:
                    dots = unit_rows(part.column("vector")) @ pivots.T
                    near = np.sqrt(np.maximum(2 - 2 * dots, 0))
                home = near.argmin(axis=1)
                own = near[np.arange(len(home)), home]
                if radii is None:
                    yield pa.RecordBatch.from_arrays([pa.array(home, pa.int64()), pa.array(own)], ["cell", "radius"])
                    continue
                limit = reach + _ROUNDING
                visits = (near <= own[:, None] + 2 * limit) & (near <= radii[:near.shape[1]] + limit)
                visits &= np.arange(near.shape[1]) < home[:, None]
                visits[np.arange(len(home)), home] = True
                row, cell = np.nonzero(visits)
                chosen = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [*chosen.columns, pa.array(cell, pa.int64()), pa.array(cell == home[row])], [*chosen.schema.names, "cell", "home"])

    return run


def _forest(close: np.ndarray) -> list[tuple[int, int]]:
    """Row and column pairs that connect all that ``close`` connects."""
    out = []
    rows_left, columns_left = close.any(axis=1), close.any(axis=0)
    for start in np.flatnonzero(rows_left):
        frontier = [(True, start)] if rows_left[start] else []
        rows_left[start] = False
        while frontier:
            is_row, at = frontier.pop()
            left = columns_left if is_row else rows_left
            hit = np.flatnonzero((close[at] if is_row else close[:, at]) & left)
            left[hit] = False
            out += [(at, h) if is_row else (h, at) for h in hit]
            frontier += [(not is_row, h) for h in hit]
    return out


def _join_block(least_cosine: float):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        left, right = key[-2].as_py(), key[-1].as_py()
        table = table.combine_chunks()
        ids, copies = table["rep"].to_numpy(), table["copies"].to_numpy()
        side = table["block"].to_numpy()
        units = unit_rows(table["vector"].chunk(0))
        a = np.flatnonzero(side == left)
        b = a if left == right else np.flatnonzero(side == right)
        close = units[a] @ units[b].T >= least_cosine
        if left == right:
            np.fill_diagonal(close, False)
        counts = np.zeros(len(ids), np.int64)
        counts[a] += close @ copies[b]
        if left != right:
            counts[b] += close.T @ copies[a]
        linked = np.flatnonzero(counts)
        forest = np.array(_forest(close), np.int64).reshape(-1, 2)
        return pa.table({
            "a": np.concatenate([ids[linked], ids[a[forest[:, 0]]]]),
            "b": pa.array(np.concatenate([ids[linked], ids[b[forest[:, 1]]]])),
            "links": np.concatenate([counts[linked], np.zeros(len(forest), np.int64)])})

    return run


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors(vec_id, embedding, label, ...)``.

    Two rows are linked if their labels are equal and the cosine of their vectors
    is at least ``least_cosine``.  ``component_id`` is the smallest ``vec_id``
    reachable over links, and ``kept`` marks the row it names.  Rows without id or
    label, and vectors that are null, empty, zero or hold null or non-finite
    components link with nothing, nor do vectors of different lengths.  Repeated
    rows link with each other; other columns are ignored.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    reach = float(np.sqrt(2 - 2 * least_cosine))
    rows = _usable(vectors)
    distinct = rows.groupBy("label", "vector").agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies")).checkpoint()
    count = distinct.count()
    wanted = min(MOST_PIVOTS, -(-count // CELL_VECTORS))
    width = distinct.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    picked = distinct.where(F.size("vector") == width["n"]).orderBy(F.xxhash64("rep"), "rep", "label").limit(wanted).select(
        "vector").toArrow() if width else None
    pivots = unit_rows(picked["vector"].combine_chunks()) if picked else np.zeros((1, 1))
    radii = np.full(len(pivots), -1.0)
    for r in distinct.select("vector").mapInArrow(_assign(pivots, reach, None), "cell long, radius double").groupBy(
            "cell").agg(F.max("radius").alias("radius")).collect():
        radii[r["cell"]] = r["radius"]

    visits = distinct.select("rep", "copies", "label", "vector").mapInArrow(
        _assign(pivots, reach, radii), "rep long, copies long, label int, vector array<double>, cell long, home boolean")
    visits = visits.withColumn("width", F.size("vector")).checkpoint()
    cell = ["label", "width", "cell"]
    sizes = visits.groupBy(*cell).agg(F.count_if("home").alias("homes"), F.count_if(~F.col("home")).alias("guests"))
    homes, guests = (F.ceil(F.col(c) / BLOCK_VECTORS).cast("int") for c in ("homes", "guests"))
    # Blocks 0, 1, ... hold the cell's own vectors, -1, -2, ... its visitors.
    blocks = visits.join(sizes.where("homes > 0"), cell).withColumn("block", F.when(
        F.col("home"), F.pmod(F.xxhash64("rep"), homes)).otherwise(-1 - F.pmod(F.xxhash64("rep"), guests)).cast("int"))
    others = F.when(F.col("home"), F.sequence(-guests, homes - 1)).otherwise(F.sequence(F.lit(0), homes - 1))
    pairs = blocks.select("rep", "copies", "vector", *cell, "block", F.explode(others).alias("other")).withColumns({
        "left": F.least("block", "other"), "right": F.greatest("block", "other")})
    found = pairs.groupBy(*cell, "left", "right").applyInArrow(
        _join_block(least_cosine), "a long, b long, links long").checkpoint()

    near = found.where("links > 0").groupBy(F.col("a").alias("near")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("links = 0").select("a", "b"))
    classes = (distinct.join(near, F.col("rep") == F.col("near"), "left")
               .join(groups, F.col("rep") == F.col("node"), "left")
               .select(F.col("label").alias("_label"), F.col("vector").alias("_vector"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"),
                       F.coalesce("component", "rep").alias("component")))
    members = rows.join(classes, (F.col("label") == F.col("_label")) & (F.col("vector") == F.col("_vector"))).select(
        F.col("vec_id").alias("_member"), "n", "component").groupBy("_member").agg(F.max("n").alias("n"), F.min("component").alias("component"))
    return vectors.select(F.col("vec_id").cast("long")).join(members, F.col("vec_id") == F.col("_member"), "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept"))
