"""Connected components of a link table, as a loop of joins over shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarisk.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; the component is its smallest node.

    In every round each node links its neighbours and itself to the smallest
    node it knows, until only stars around the smallest nodes are left.  The
    number of links never grows past twice the first.  Each round is written to
    the shared checkpoint folder, so a lost executor costs one round at most.
    Links with a null end and links of a node to itself are ignored.
    """
    checkpoint_dir(links.sparkSession)

    def canonical(df: DataFrame) -> DataFrame:
        return (df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .groupBy("a", "b").agg(F.lit(1).alias("_one")).select("a", "b"))

    def summary(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    current = canonical(links).checkpoint()
    before = summary(current)
    while before[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).select(
            F.col("a").alias("node"), F.least("a", "low").alias("low"))
        moved = both.join(smallest, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        current = canonical(moved.unionByName(smallest.toDF("a", "b"))).checkpoint()
        after = summary(current)
        if after == before:
            break
        before = after
    roots = current.groupBy(F.col("b").alias("node")).agg(F.first("b").alias("component"))
    return current.toDF("node", "component").unionByName(roots)
