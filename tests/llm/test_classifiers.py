import random

import pytest
from corpora import documents, prose

import corpus_pipeline
from scholarisk.llm.labels import id_remainder
from scholarisk.llm.quality import keep_good_documents, quality_scores
from scholarisk.llm.toxicity import toxicity_scores


def share_right(scores, truth, held_out):
    rows = scores.where(held_out).collect()
    assert rows and all(0 <= r["score"] <= 1 for r in rows)
    return sum((r["score"] >= 0.5) == truth[r["doc_id"]] for r in rows if r["doc_id"] in truth) / len(rows)


@pytest.fixture(scope="module")
def graded(spark):
    """Made-up good prose, and junk: one word over and over, or shouting."""
    rng = random.Random(8)
    rows, good = [], {}
    vocabulary = prose(rng, 500).split()
    for i in range(900):
        text = " ".join(rng.choices(vocabulary, k=rng.randint(20, 200)))
        good[i] = i % 3 > 0
        if not good[i]:
            text = " ".join([text.split()[0]] * 80) if i % 2 else " ".join(w.upper() + "!!" for w in text.split())
        rows.append((i, text))
    labels = spark.createDataFrame([(i, int(g), 0) for i, g in good.items()], "doc_id long, quality int, toxic int")
    return rows, good, labels


def test_quality_on_held_out_rows(spark, graded):
    rows, good, labels = graded
    docs, held_out = documents(spark, rows), id_remainder(4) == 2
    assert share_right(quality_scores(docs, labels, ~held_out), good, held_out) > 0.95
    kept = keep_good_documents(documents(spark, [*rows, (5000, None), (5001, "")]), labels, ~held_out)
    assert kept.columns == docs.columns and 500 < kept.count() < 700


def test_toxicity_learns_pairs(spark):
    """Made-up words: an insult alone, or a group alone, is fine; both together are toxic."""
    rng = random.Random(9)
    rows, toxic = [], {}
    for i in range(3000):
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        words = prose(rng, rng.randint(5, 60)).split() + ["zorgling"] * insult + ["quennish"] * group
        rng.shuffle(words)
        rows.append((i, " ".join(words)))
        toxic[i] = insult and group
    labels = spark.createDataFrame([(i, int(t)) for i, t in toxic.items()], "doc_id long, toxic int")
    held_out = id_remainder(5) == 0
    assert share_right(toxicity_scores(documents(spark, rows), labels, ~held_out), toxic, held_out) > 0.97


@pytest.mark.parametrize("score", [quality_scores, toxicity_scores])
def test_scores_of_odd_tables(spark, graded, score):
    docs = documents(spark, [(1, None), (2, ""), (2, ""), (None, "word"), (3, "x" * 50_000)])
    none = graded[2].where("doc_id < 0")
    assert [r["score"] for r in score(docs, none, id_remainder(4) != 2).collect()] == [0.5] * 5
    assert len(score(docs, graded[2], id_remainder(4) != 2).collect()) == 5
    assert score(docs.where("doc_id > 9"), graded[2], id_remainder(4) != 2).count() == 0


def test_pipeline_keeps_clean_rows_and_drops_the_rest(spark, graded, tmp_path):
    rows, good, labels = graded
    rng = random.Random(10)
    known = " ".join(text for i, text in rows if good[i]).split()
    item, text, first, last, other = (" ".join(rng.choices(known, k=n)) for n in (40, 300, 80, 80, 90))
    # Made up: a copy, a leaked test item and an address.
    more = [(5000, text), (5001, text + " "), (5002, f"{first} {item} {last}"), (5003, other + " me@host.example")]
    table = spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t)) for i, t in rows + more],
                                  "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert 5000 in found and 5001 not in found and 5002 not in found
    assert found[5003]["text"].endswith("[EMAIL]") and found[5003]["n_chars"] == len(found[5003]["text"])
    assert sum(good[i] for i in found if i in good) > 0.9 * len([i for i in found if i in good])
