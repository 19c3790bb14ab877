"""Jobs that follow students over time, on small made-up tables and against week-by-week scoring."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from scholarisk.operators import cleaning, identity, replay as replay_steps, rules, signals
from scholarisk.operators.drift import feature_drift
from scholarisk.plans.monitoring import early_warning_replay_job, households_job, period_attenders_job
from scholarisk.sources.tables import read_table

DAY = dt.date(2025, 1, 6)


def cells(spark, rows):
    return spark.createDataFrame([(r, DAY + dt.timedelta(d), p) for r, d, p in rows], "roll_no long, day date, present int")


def test_streaks_ignore_days_without_a_mark(spark):
    got = signals.absence_streaks(cells(spark, [(1, 0, 0), (1, 5, 0), (1, 6, 1), (1, 9, 0), (2, 0, 1), (3, 1, 0), (3, 2, 1)]))
    found = sorted((r[0], (r[1] - DAY).days, (r[2] - DAY).days, r[3], r[4]) for r in got.collect())
    assert found == [(1, 0, 5, 2, False), (1, 9, 9, 1, True), (3, 1, 1, 1, False)]


def test_tasks_of_the_replay_do_not_grow_with_its_rows(spark, monkeypatch):
    monkeypatch.setattr(replay_steps, "ROWS_PER_TASK", 10)
    rows = replay_steps.shared_out(spark.range(1_000).withColumnRenamed("id", "roll_no"), 1_000, "roll_no")
    assert rows.rdd.getNumPartitions() == 100


def test_a_day_stands_out_after_a_week(spark):
    rows = [(s, d, int(s != d % 10)) for s in range(10) for d in range(12) if d != 9] + [(s, 9, 0) for s in range(10)]
    roster = spark.createDataFrame([(s, "A", None, "x") for s in range(9)], "roll_no long, department string, batch string, section string")
    got = signals.attendance_outliers(cells(spark, rows), roster).where("scope = 'institution'").collect()
    assert [((r["day"] - DAY).days, r["students"], r["direction"]) for r in got] == [(9, 10, "low")]


# Made-up names, misspelt at either end and in the middle.
PEOPLE = [(1, "Maria  Gonzales", "a"), (2, "naria gonzales", "a"), (3, "Maria Gonzalez", None), (4, "Maria Gonzales", "b"), (5, "Ma Li", "a"),
          (6, "ma li ", "a"), (7, "Ma Lu", "a"), (8, "", None), (9, " ", None), (10, "Mariagonzale", "a"), (11, "Tom Gonzales", "a")]


def test_misspelt_names_are_found(spark):
    got = identity.double_students(spark.createDataFrame(PEOPLE, "roll_no long, name string, dob string")).collect()
    assert sorted((r["roll_no"], r["other_roll_no"], r["edits"]) for r in got) == [
        (1, 2, 1), (1, 3, 1), (1, 10, 2), (2, 3, 2), (3, 4, 1), (3, 10, 2), (5, 6, 0)]


def test_shortened_names_are_not_broadcast(spark, capsys):
    identity.similar_names(spark.range(9).select(F.concat(F.lit("made up name "), "id").alias("name"))).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_households_are_linked_through_others(spark):
    rows = [(5, " A@x.example", None), (3, "a@X.example ", "+00 12345-67890"), (9, None, "1234567890"), (9, "z at x", "123"), (7, None, "123"), (7, None, "")]
    got = identity.households(spark.createDataFrame(rows + rows[:2], "roll_no long, parent_email string, contact_no string"))
    assert sorted(map(tuple, got.collect())) == [(3, 3, 3), (5, 3, 3), (7, 7, 1), (9, 3, 3)]


def test_attenders_of_every_span(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    present = {}
    for r in cleaning.clean_attendance(read_table(spark, folder, "attendance_marks")).collect():
        monday = r["day"] - dt.timedelta(r["day"].weekday())
        present.setdefault(monday, set()).update([r["roll_no"]] if r["present"] else [])
    got = {(r[0], r[1]): r[2] for r in period_attenders_job(spark, folder).collect()}
    assert set(got) == {(a, b) for a in present for b in present if a <= b}
    for (a, b), estimate in got.items():
        assert estimate == pytest.approx(len(set().union(*[s for week, s in present.items() if a <= week <= b])), rel=0.05)


def test_drift_names_the_shifted_feature(spark):
    rng = random.Random(3)
    rows = [(t, rng.gauss(2 * t, 1), rng.gauss(0, 1), rng.choice("ab") if t else "b", None) for t in (False, True) for _ in range(400)]
    table = spark.createDataFrame(rows, "training boolean, moved double, still double, word string, empty double")
    got = {r["feature"]: r for r in feature_drift(table).collect()}
    assert [f for f, r in sorted(got.items()) if r["drifted"]] == ["moved", "word"]
    assert got["empty"]["drift"] == 0 and 0.4 < got["word"]["drift"] < 0.6
    alone = feature_drift(table.where("training")).collect()
    assert {(r["training_count"], r["scoring_count"], r["drift"], r["drifted"]) for r in alone} == {(400, 0, None, None)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_equals_scoring_each_week(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    marks, bills = read_table(spark, folder, "attendance_marks"), cleaning.clean_fee_bills(read_table(spark, folder, "fee_bills")).cache()
    tests, roster = signals.usable_tests(read_table(spark, folder, "class_tests")).cache(), cleaning.clean_roster(read_table(spark, folder, "roster")).cache()
    replay = early_warning_replay_job(spark, folder).cache()
    weeks = sorted(r[0] for r in replay.select("as_of").distinct().collect())
    for sunday in (weeks[0], weeks[len(weeks) // 2], weeks[-1]):
        known = tests.where(F.col("taken_on") <= sunday).withColumn("attempts", F.lit(0)).withColumn("assessment", F.col("taken_on").cast("string"))
        later = F.col("payment_date") > sunday
        due = bills.where(F.coalesce(F.col("last_date") <= sunday, F.lit(True))).withColumn(
            "paid_fee", F.when(later, 0).otherwise(F.col("paid_fee"))).withColumn("payment_date", F.when(~later, F.col("payment_date")))
        subjects = rules.subject_scores(cleaning.clean_assessment_scores(known))
        master = rules.student_master(
            roster, rules.attendance_ratio(cleaning.clean_attendance(marks.where(F.to_date("recorded_at") <= sunday))),
            rules.assessment_summary(roster, subjects), rules.fee_ledger(due, sunday))
        want = {r["roll_no"]: (r["risk_score"], r["risk_tier"]) for r in rules.rule_risk(master).join(known.select("roll_no").distinct(), "roll_no").collect()}
        got = {r["roll_no"]: (r["risk_score"], r["risk_tier"]) for r in replay.where(F.col("as_of") == sunday).collect()}
        assert got.keys() == want.keys()
        for roll, (score, tier) in want.items():
            assert got[roll] == (pytest.approx(score, abs=1e-12), tier)
    first = {}
    for r in sorted(replay.collect(), key=lambda r: r["as_of"]):
        assert r["first_warning"] == (r["risk_tier"] != "Low" and r["roll_no"] not in first)
        if r["risk_tier"] != "Low":
            first.setdefault(r["roll_no"], r["as_of"])
