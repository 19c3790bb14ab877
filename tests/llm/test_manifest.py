import random
from hashlib import sha256

from corpora import documents, odd_rows
from pyspark.sql import functions as F

from scholarisk.llm.manifest import BLOCK, add_proofs, folded_root, row_digest, siblings


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _tree(leaves):
    """Root of a list of digests, and each leaf's siblings end to end, level by level."""
    found, inside = [""] * len(leaves), [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = [range(k, min(k + 3, len(leaves))) for k in range(0, len(leaves), 3)]
        for run in runs:
            for k in run:
                for leaf in inside[k]:
                    found[leaf] += "".join(leaves[j] for j in run if j != k)
        leaves, inside = [_hash(*[leaves[k] for k in run]) for run in runs], [sum((inside[k] for k in run), []) for run in runs]
    return leaves[0], found


def _check(rows):
    proven = rows.withColumn("leaf", row_digest("doc_id", "source", "text"))
    found = add_proofs(proven, "source", "doc_id").select("*", siblings(F.col("proof")).alias("path"),
                                                          folded_root(F.col("leaf"), F.col("proof")).alias("folded")).collect()
    groups = {}
    for r in found:
        said = "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r["doc_id"], r["source"], r["text"]))
        assert r["leaf"] == _hash(said) and r["folded"] == r["root"]
        groups.setdefault(r["source"], []).append(r)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [sorted(groups[s], key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, r["leaf"])) for s in names]
    subroots = [_tree([r["leaf"] for r in each]) for each in trees]
    root, above = _tree([s for s, _ in subroots])
    for each, (subroot, paths), rest in zip(trees, subroots, above):
        assert [(r["subroot"], r["root"], r["path"]) for r in each] == [(subroot, root, p + rest) for p in paths]
    return len(found)


def test_proofs_against_a_plain_tree(spark):
    rows = [*odd_rows(random.Random(2)), (None, "no id"), (5, "twice"), (5, "twice"), *[(i, str(i)) for i in range(2000, 2000 + 2 * BLOCK)]]  # two rounds of blocks
    number = F.coalesce("doc_id", F.lit(0)) % 11
    docs = documents(spark, rows).withColumn("source", F.when(number < 8, "hot").when(number < 9, "é").when(number < 10, "")).withColumn("root", F.lit("clash"))
    assert _check(docs) == len(rows)
    assert _check(docs.where("doc_id < 2050")) > 50
    assert _check(docs.where("doc_id = 2000")) == 1


def test_blocks_stay_whole_after_late_broadcasts(spark):
    # As with large tables: joins are planned with shuffles and only broadcast once sizes are known.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "50k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.adaptive.nonEmptyPartitionRatioForBroadcastJoin": "0"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        assert _check(documents(spark, [(i, str(i)) for i in range(BLOCK + 500)])) == BLOCK + 500
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value else spark.conf.unset(key)


def test_a_changed_row_fails(spark):
    docs = documents(spark, [(i, f"line\n{i}") for i in range(30)])
    changed = F.when(F.col("doc_id") == 7, F.lit("other")).otherwise(F.col("text"))
    rows = docs.select("doc_id", "source", row_digest("doc_id", "text").alias("leaf"), row_digest("doc_id", changed).alias("now"))
    proven = add_proofs(rows, "source", "doc_id")
    assert [r["doc_id"] for r in proven.where(folded_root(F.col("now"), F.col("proof")) != F.col("root")).collect()] == [7]
    assert add_proofs(rows.where("false"), "source", "doc_id").count() == 0
