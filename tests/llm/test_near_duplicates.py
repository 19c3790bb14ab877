import random

import numpy as np
import xxhash
from corpora import documents, odd_rows, prose

from scholarisk.llm import embeddings
from scholarisk.operators.components import connected_components
from scholarisk.llm.simhash import keep_one_of_each_group, simhash_groups


def components_by_hand(nodes, linked):
    out, left = {}, set(nodes)
    for root in sorted(nodes):
        frontier = [root] if root in left else []
        left -= {root}
        while frontier:
            at = frontier.pop()
            out[at] = root
            near = {n for n in left if linked(at, n)}
            left -= near
            frontier += near
    return out


def fingerprint_by_hand(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_matches_brute_force(spark):
    rng = random.Random(3)
    rows = odd_rows(rng)
    base = prose(rng, 400).split()
    for i in range(60):  # a chain of ever more changes
        base[rng.randrange(400)] = "changed"
        rows.append((2000 + i, " ".join(base).upper() if i % 2 else "  ".join(base)))
    prints = {doc: fingerprint_by_hand(text) for doc, text in rows}
    want = components_by_hand(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    docs = documents(spark, rows)
    found = simhash_groups(docs).collect()
    assert {r["doc_id"]: int(r["fingerprint"], 16) for r in found} == prints
    assert {r["doc_id"]: r["component_id"] for r in found} == want
    assert len(set(want.values())) < len(rows) - 40
    kept = keep_one_of_each_group(docs)
    assert {r["doc_id"] for r in kept.collect()} == set(want.values()) and kept.columns == docs.columns


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(5, 5), (None, 3), (2, 1), (2, 1)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {**dict.fromkeys(range(1, 41), 1), **dict.fromkeys(range(100, 130), 100)}
    assert len(found) == 70
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def vector_groups_by_hand(rows):
    usable = {i: (np.array(v, float) / np.linalg.norm(v), label) for i, v, label in rows
              if v and label is not None and None not in v and np.isfinite(v).all() and any(v)}

    def linked(a, b):
        (u, p), (v, q) = usable[a], usable[b]
        return a != b and p == q and len(u) == len(v) and u @ v >= 0.93

    groups = components_by_hand(usable, linked)
    return {i: (sum(linked(i, j) for j in usable), groups[i]) if i in usable else (0, i) for i, _, _ in rows}


def test_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL_VECTORS", 30)  # several cells, several blocks in each
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 16)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    vectors = centres[rng.integers(0, 12, 300)] + rng.normal(size=(300, 8)) * 0.28
    rows = [(i, [float(np.float32(x)) for x in v], int(i % 2)) for i, v in enumerate(vectors)]
    rows += [(1000 + i, rows[4][1], 0) for i in range(40)]  # exact copies
    rows += [(2000, None, 0), (2001, [], 0), (2002, [0.0] * 8, 0), (2003, [1.0, None] * 4, 0), (2004, [float("nan")] * 8, 0),
             (2005, [float("inf")] * 8, 0), (2006, rows[4][1], None), (2007, [1.0, 2.0], 0), (2008, [2.0, 4.0], 0)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, cell string")
    found = embeddings.near_duplicate_vectors(table).collect()
    want = vector_groups_by_hand(rows)
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == want
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)
    assert sum(n for n, _ in want.values()) > 2000
    assert embeddings.near_duplicate_vectors(table.where("vec_id < 0")).count() == 0
