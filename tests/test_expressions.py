"""Parsing and labelling expressions on small hand-written rows, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from scholarisk.functions import labels, parsing


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_day_labels_day_first_and_iso(spark):
    got = one_col(spark, ["01-02-2025", "2/1/2025", " 3/4/2025 ", "2025-01-05", "31-02-2025",
                          "Day 5", "12/13/2025", "", None],
                  lambda c: parsing.parse_date(c, parsing.DAY_LABEL_FORMATS))
    assert got == [dt.date(2025, 2, 1), dt.date(2025, 1, 2), dt.date(2025, 4, 3),
                   dt.date(2025, 1, 5), None, None, None, None, None]


def test_fee_dates_reject_text(spark):
    got = one_col(spark, ["2024-07-15", "05/02/2025", "not paid", "5/2/2025", None],
                  lambda c: parsing.parse_date(c, parsing.FEE_DATE_FORMATS))
    assert got == [dt.date(2024, 7, 15), dt.date(2025, 2, 5), None, None, None]


def test_presence_markers(spark):
    got = one_col(spark, ["P", "p", " P", "1", "A", "a", "0", "L", "", None],
                  parsing.presence_flag)
    assert got == [1, 1, 1, 1, 0, 0, 0, 0, 0, 0]


def test_scores_only_plain_numbers(spark):
    got = one_col(spark, ["72", " 72.5 ", "AB", "-", "", None, "0", "100"],
                  parsing.decimal_or_null)
    assert got == [72.0, 72.5, None, None, None, None, 0.0, 100.0]


def test_subject_names(spark):
    got = one_col(spark, ["physics", "Maths ", " HISTORY", "Art"], parsing.canonical_subject)
    assert got == ["Physics", "Maths", "History", "Art"]


def test_email_domain(spark):
    got = one_col(spark, ["a@x.org", "a@b@c", "x at host", "a@", None], parsing.email_domain)
    assert got == ["x.org", "b", None, "", None]


def test_risk_labels(spark):
    # Labels made up for the test, with invisible characters inside.
    values = ["High Risk", "\U0001F534 High", "high risk", "HIGH", "\U0001F534",
              "Hi‍gh Risk", "Lo​w Risk", "﻿Medium Risk", "\U0001F7E1️",
              "MED", "Unknown", None, "\U0001F7E2 but high"]
    got = one_col(spark, values, labels.normalize_risk_label)
    assert got == ["High", "High", "High", "High", "High", "High", "Low", "Medium", "Medium",
                   "Medium", None, None, "Low"]


def test_model_tiers_at_cut_offs(spark):
    got = one_col(spark, [0.7, 0.6999, 0.5, 0.4999, 0.0, 1.0],
                  lambda c: F.struct(labels.model_risk_level(c), labels.model_risk_score(c)),
                  "double")
    assert [tuple(r) for r in got] == [("High Risk", 3), ("Medium Risk", 2), ("Medium Risk", 2),
                                       ("Low Risk", 1), ("Low Risk", 1), ("High Risk", 3)]


def test_rule_tiers_at_cut_offs(spark):
    got = one_col(spark, [0.4, 0.3999, 0.7, 0.6999], labels.rule_tier, "double")
    assert got == ["Medium", "Low", "High", "Medium"]


def test_percentages_round_half_even(spark):
    got = one_col(spark, [0.18925, 0.18935, 0.835293, 0.5], labels.percent_2dp, "double")
    assert got == [18.92, 18.94, 83.53, 50.0]
