"""Training-set preparation and model fitting on a small planted-signal table."""

import math
import pickle

import numpy as np
import pytest
from pyspark.sql import functions as F

from scholarisk.models import prepare
from scholarisk.operators.features import CATEGORICAL_FEATURES, FEATURE_COLUMNS


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up students: dropouts attend less; some values missing.
    rng = np.random.default_rng(7)
    n = 240
    records = []
    for i in range(n):
        label = int(rng.random() < 0.3)
        att = float(rng.normal(60 if label else 85, 8))
        rec = {c: float(rng.normal()) for c in FEATURE_COLUMNS if c not in CATEGORICAL_FEATURES}
        rec.update(attendance_percentage=att, gender=["Female", "Male", None][i % 3],
                   email_domain=["example.org", "school.test"][i % 2],
                   parent_email_domain=None if i % 5 == 0 else "example.net")
        if i % 17 == 0:
            rec["fee_paid_ratio"] = None
        records.append((1000 + i, *[rec[c] for c in FEATURE_COLUMNS], label))
    schema = ", ".join(["roll_no long"] + [
        f"{c} string" if c in CATEGORICAL_FEATURES else f"{c} double" for c in FEATURE_COLUMNS]
        + ["label int"])
    return spark.createDataFrame(records, schema).cache()


def test_folds_balanced_and_stable(rows):
    a = prepare.with_folds(rows, 5, 42)
    counts = a.groupBy("label", "fold").count().collect()
    for label in (0, 1):
        sizes = [r["count"] for r in counts if r.label == label]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
    b = prepare.with_folds(rows.repartition(5).orderBy(F.rand(3)), 5, 42)
    assert sorted(a.select("roll_no", "fold").collect()) == \
        sorted(b.select("roll_no", "fold").collect())


def test_class_weights_law(rows):
    w = prepare.class_weights(rows).collect()
    assert math.isclose(sum(r.weight * r.label_rows for r in w), rows.count())


def test_matrix_holds_scaled_numbers_and_one_entry_per_category(rows):
    out = np.array([r["features"] for r in prepare.prepared_matrix(rows).collect()])
    assert out.shape == (240, 25 + 3 + 2 + 2)
    assert np.allclose(out[:, :25].mean(axis=0), 0.0, atol=1e-9)
    assert all((out[:, a:b].sum(axis=1) == 1).all() for a, b in ((25, 28), (28, 30), (30, 32)))


def test_any_number_of_categories_gets_positions(spark):
    many = spark.range(120_000).select(F.lit("F").alias("gender"), F.concat("id", F.lit(".test")).alias("email_domain"),
                                       F.lit(None).cast("string").alias("parent_email_domain"))
    found = prepare.vocabulary_table(many).where("feature = 'email_domain'").agg(
        F.count_distinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(found) == (120_000, 0, 119_999)


def test_synthetic_labels_follow_propensity(spark):
    props = spark.range(4000).select(
        F.col("id").alias("roll_no"), F.lit(None).cast("double").alias("fee_paid_ratio"),
        F.lit(0).alias("payment_delay_days"), ((F.col("id") % 10) / 10.0).alias("propensity"))
    labels = prepare.synthetic_labels(props, 42)
    p = props.toPandas().propensity
    ones = labels.agg(F.sum("label")).first()[0]
    assert abs(ones - p.sum()) <= 4 * math.sqrt((p * (1 - p)).sum())
    again = prepare.synthetic_labels(props.repartition(3), 42)
    assert sorted(labels.collect()) == sorted(again.collect())


def ranked_share(score, label):
    """Share of (positive, negative) pairs in the right order, ties counting one half."""
    gaps = score[label == 1][:, None] - score[label == 0]
    return float(((gaps > 0) + (gaps == 0) / 2).mean())


def walked(tree, row, numeric):
    """The leaf value of one row, by going down the tree node by node."""
    at = 0
    while tree.left[at]:
        value, bound = row[tree.column[at]], tree.bound[at]
        at = tree.left[at] + (0 if (value <= bound if tree.column[at] < numeric else value == bound) else 1)
    return tree.value[at]
