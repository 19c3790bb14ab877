"""A Merkle manifest: one digest for a whole dataset, and for each row a proof that it is in it.

The rows of each group are the leaves of a tree in which every three neighbours have
one parent; the groups' roots are the leaves of one more tree.  Trees are worked through
by time-forward processing: a node sends its digest to its parent, and a priority queue
ordered by node label hands the messages over once all earlier nodes are done.  A second
sweep in reverse order sends every node the rest of its path to the root.

A tree of any size is cut into blocks of a few levels.  Within a block a task holds the
queue; between blocks it is external: Spark's shuffle sorts the messages by label and
spills where needed.  So no task sees more of a tree than one block.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from scholarisk.session import checkpoint_dir

CHILDREN = 3
BLOCK_LEVELS = 7  # a block has up to 3**7 nodes at its foot
BLOCK = CHILDREN ** BLOCK_LEVELS
_SLOT_BITS = 33  # monotonically_increasing_id keeps the row number of a partition in these bits
# What a node gets from above: its siblings level by level, the root of its group and that of all groups.
MESSAGE = "struct<proof:array<struct<before:string,after:string>>,subroot:string,root:string>"

Label = tuple[int, int]  # level above the block's foot, and place in that level


def field(value: Column) -> Column:
    """A value as its length in bytes, a colon and its text, so that joined fields stay apart; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def row_digest(*columns: Column | str) -> Column:
    """The leaf of a row: a digest of these columns, nulls and empty texts told apart."""
    return digest(*[field(F.col(c) if isinstance(c, str) else c) for c in columns])


def send_digests(foot: list[str], levels: int) -> dict[Label, list[str]]:
    """Bottom up: the digests that every node of a block gets from its children, in the order of the nodes' labels."""
    queue = [((1, i // CHILDREN), i, own) for i, own in enumerate(foot)] if levels else []  # in order, so a heap already
    received: dict[Label, list[str]] = {}
    while queue:
        label = queue[0][0]
        children = received[label] = []
        while queue and queue[0][0] == label:
            children.append(heapq.heappop(queue)[2])
        level, place = label
        if level < levels:
            heapq.heappush(queue, ((level + 1, place // CHILDREN), place, sha256("".join(children).encode()).hexdigest()))
    return received


def send_proofs(received: dict[Label, list[str]], rest: list[dict]) -> list[list[dict]]:
    """Top down: each node's siblings on both sides, level by level up to the root; ``rest`` is the top's own proof."""
    proofs: dict[Label, list[dict]] = {label: rest for label in [next(reversed(received), (0, 0))]}
    for (level, place), children in reversed(received.items()):
        above = proofs.pop((level, place))
        for i in range(len(children)):
            step = {"before": "".join(children[:i]), "after": "".join(children[i + 1:])}
            proofs[level - 1, CHILDREN * place + i] = [step, *above]
    return [proofs[label] for label in sorted(proofs)]


def _levels(size: int) -> int:
    """Levels above the leaves of a tree of ``size`` leaves."""
    levels = 0
    while size > 1:
        size, levels = -(-size // CHILDREN), levels + 1
    return levels


def _by_block(nodes: DataFrame, work: Callable[[pa.Table, int], pa.Table], schema: StructType | str) -> DataFrame:
    """Run ``work(rows, levels)`` on every block, its rows in order of their place.

    Blocks are groups, not runs of sorted partitions: a join of the same keys may leave its
    rows where they lie, and only a group is then sure to be whole.
    """

    def run(block: pa.Table) -> pa.Table:
        return work(block.sort_by("_place"), min(_levels(block["_size"][0].as_py()), BLOCK_LEVELS))

    return nodes.groupBy("_tree", F.floor(F.col("_place") / BLOCK)).applyInArrow(run, schema)


def _tops(rows: pa.Table, levels: int) -> pa.Table:
    """The digest at the top of a block, as a leaf of the tree of blocks above it."""
    size = -(-rows["_size"][0].as_py() // BLOCK)
    return pa.table({"_tree": rows["_tree"][:1], "_place": pa.array([rows["_place"][0].as_py() // BLOCK]), "_size": pa.array([size]),
                     "_digest": pa.array([_top(rows, send_digests(rows["_digest"].to_pylist(), levels))])})


def _top(rows: pa.Table, received: dict[Label, list[str]]) -> str:
    return sha256("".join(next(reversed(received.values()))).encode()).hexdigest() if received else rows["_digest"][0].as_py()


def _proven(rows: pa.Table, levels: int) -> pa.Table:
    """Every node of a block with its proof and the roots above it, as far as the block above has sent them."""
    received = send_digests(rows["_digest"].to_pylist(), levels)
    sent = rows["_sent"][0].as_py() or {"proof": [], "subroot": None, "root": _top(rows, received)}
    proofs = [sent | {"proof": proof} for proof in send_proofs(received, sent["proof"])]
    return rows.drop(["_sent"]).append_column("_message", pa.array(proofs, rows["_sent"].type))


def _placed(leaves: DataFrame, order: Column) -> DataFrame:
    """``leaves`` with their place in their tree and its size, without one task for a large tree."""
    key = [F.col("_tree"), order, F.col("_digest")]
    rows = (leaves.checkpoint().repartitionByRange(*key).sortWithinPartitions(*key)
            .withColumn("_slot", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_slot", _SLOT_BITS)).checkpoint())
    # A row for each tree in each partition: a large tree has as many as there are partitions.
    tree = Window.partitionBy("_tree")
    shares = rows.groupBy("_tree", "_part").agg(F.min("_slot").alias("_first"), F.count(F.lit(1)).alias("_n")).select(
        F.col("_tree").alias("_of"), F.col("_part").alias("_in"), "_first", F.sum("_n").over(tree).alias("_size"),
        F.coalesce(F.sum("_n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    return rows.join(shares, (F.col("_tree") == F.col("_of")) & (F.col("_part") == F.col("_in"))).withColumn(
        "_place", F.col("_before") + F.col("_slot") - F.col("_first")).drop("_slot", "_part", "_first", "_before", "_of", "_in").checkpoint()


def _climb(placed: DataFrame) -> list[DataFrame]:
    """The leaves, the tops of their blocks, the tops of the blocks of those, and so on to the roots."""
    rounds, largest = [placed], placed.agg(F.max("_size")).first()[0] or 1
    while len(rounds) == 1 or largest > 1:
        nodes = rounds[-1].select("_tree", "_place", "_size", "_digest")
        rounds.append(_by_block(nodes, _tops, "_tree string, _place long, _size long, _digest string").checkpoint())
        largest = -(-largest // BLOCK)
    return rounds


def _descend(rounds: list[DataFrame], sent: DataFrame | None) -> DataFrame:
    """The leaves with their ``_message``; ``sent(_of, _block, _sent)`` is what the roots get from above."""
    found = None
    for nodes in reversed(rounds):
        if found is not None:
            sent = found.select(F.col("_tree").alias("_of"), F.col("_place").alias("_block"), F.col("_message").alias("_sent"))
        nodes = nodes.withColumn("_sent", F.lit(None).cast(MESSAGE)) if sent is None else nodes.join(
            sent, (F.col("_tree") == F.col("_of")) & (F.floor(F.col("_place") / BLOCK) == F.col("_block"))).drop("_of", "_block")
        schema = StructType([*nodes.drop("_sent").schema.fields, StructField("_message", nodes.schema["_sent"].dataType)])
        found = _by_block(nodes, _proven, schema)
    return found


def add_proofs(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Put the ``leaf`` digests of all rows under one root and prove each row's place.

    Rows with the same ``group`` form one tree, sorted by ``order``, then by digest;
    the groups' roots form the tree above, sorted by group.  Nulls come first, and rows
    without a group are a group.  Adds ``subroot`` (the group's root), ``root`` and
    ``proof``: the siblings ``before`` and ``after`` the row's node on each level from
    the leaf to the root.  All columns stay, but older ones with these names.  Repeated
    rows are leaves of their own.  An empty table gives an empty result.
    """
    checkpoint_dir(rows.sparkSession)
    leaves = rows.drop("subroot", "root", "proof")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = leaves.select(F.struct("*").alias("_row"), tree.alias("_tree"), F.col(leaf).alias("_digest"))
    *rounds, subroots = _climb(_placed(leaves, F.col(f"_row.{order}")))
    groups = subroots.select(F.col("_tree").alias("_group"), F.lit("groups").alias("_tree"), "_digest")
    above = _descend(_climb(_placed(groups, F.col("_group")))[:-1], None).select(
        F.col("_group").alias("_of"), F.lit(0).cast("long").alias("_block"),
        F.struct("_message.proof", F.col("_digest").alias("subroot"), "_message.root").alias("_sent"))
    return _descend(rounds, above).select("_row.*", "_message.subroot", "_message.root", "_message.proof")


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its siblings give; another one than the dataset's if the row has changed."""
    return F.aggregate(proof, leaf, lambda node, level: digest(level["before"], node, level["after"]))


def siblings(proof: Column) -> Column:
    """All digests of a proof end to end, from the leaf's siblings to those below the root."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), "")
