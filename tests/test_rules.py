"""Rule factors, scores and the master table on hand-computed cases."""

import datetime as dt

import pytest

from scholarisk.config import RuleConfig
from scholarisk.operators import rules

MASTER = ("roll_no long, name string, parent_email string, department string, batch string, "
          "section string, attendance_ratio double, avg_all_marks double, "
          "total_failed_attempts long, marks_below_40 int, fee_paid_ratio double, "
          "payment_delay_days int")


def master(spark, rows):
    return spark.createDataFrame(
        [(i + 1, f"S{i}", None, None, None, None, *r) for i, r in enumerate(rows)], MASTER)


def test_factors_at_thresholds(spark):
    m = master(spark, [
        (0.75, 40.0, 0, 0, 1.0, 0),      # exactly at every threshold: no risk
        (0.375, 20.0, 5, 0, 0.5, 15),    # halfway on attendance and marks
        (1.0, 100.0, 0, 0, 1.2, 0),      # overpaid, nothing overdue
        (0.0, 0.0, 10, 7, 0.0, 90),      # everything saturated
    ])
    got = {r.roll_no: r for r in rules.rule_risk(m).collect()}
    assert (got[1].att_factor, got[1].ass_factor, got[1].fee_factor, got[1].attempts_factor) \
        == (0.0, 0.0, 0.0, 0.0)
    assert got[2].att_factor == pytest.approx(0.5) and got[2].ass_factor == pytest.approx(0.5)
    assert got[2].fee_factor == pytest.approx(0.5) and got[2].attempts_factor == 1.0
    assert got[3].fee_factor == 0.0
    assert got[4].risk_score == pytest.approx(1.0) and got[4].risk_tier == "High"
    assert got[1].risk_tier == "Low" and got[1].recommendation == "Low Risk. Continue monitoring."


def test_zero_thresholds_and_zero_weights(spark):
    m = master(spark, [(0.5, 30.0, 1, 1, 0.9, 3)])
    zero = RuleConfig(config_id=5, att_threshold=0.0, score_threshold=0.0)
    row = rules.risk_factors(m, zero).first()
    assert row.att_factor == 0.0 and row.ass_factor == 0.0
    scored = rules.rule_risk_scores(m, [RuleConfig(config_id=6, w_att=0.0, w_ass=0.0, w_fee=0.0,
                                                   w_attempts=0.0)]).first()
    assert scored.risk_score == 0.0 and scored.risk_tier == "Low"


def test_zero_overdue_days_rejected():
    with pytest.raises(ValueError):
        RuleConfig(fee_overdue_days=0)


def test_sweep_counts_sum_to_students(spark):
    m = master(spark, [(0.1 * i, 10.0 * i, i, i % 3, 0.1 * i, 5 * i) for i in range(11)])
    configs = [RuleConfig(), RuleConfig(config_id=2, w_att=0.6, w_ass=0.2, w_fee=0.1)]
    table = spark.createDataFrame([(1, "default"), (2, "other")], "config_id long, config_name string")
    sweep = rules.rule_config_sweep(rules.rule_risk_scores(m, configs), table).collect()
    assert len(sweep) == 2
    for r in sweep:
        assert r.low_count + r.medium_count + r.high_count == r.students == 11


def test_fee_ledger_overdue_rules(spark):
    bills = spark.createDataFrame([
        (1, 1, "a", 100, 100, dt.date(2025, 1, 1), dt.date(2025, 1, 11), None),   # paid late
        (2, 2, "b", 100, 50, dt.date(2025, 3, 2), None, None),                    # unpaid, overdue
        (3, 3, "c", 100, 50, dt.date(2025, 5, 1), None, None),                    # due after as_of
        (4, 4, "d", 0, 0, None, None, None),                                      # nothing billed
        (5, 5, "e", 100, 100, dt.date(2025, 1, 10), dt.date(2025, 1, 1), None),   # paid early
    ], "bill_no long, roll_no long, name string, total_fee long, paid_fee long, "
       "last_date date, payment_date date, exported_at timestamp")
    got = {r.roll_no: r for r in rules.fee_ledger(bills, dt.date(2025, 4, 1)).collect()}
    assert got[1].payment_delay_days == 10
    assert got[2].payment_delay_days == 30
    assert got[3].payment_delay_days == 0
    assert got[4].fee_paid_ratio == 1.0 and got[4].payment_delay_days == 0
    assert got[5].payment_delay_days == 0


def test_missing_subject_counts_below_pass(spark):
    roster = spark.createDataFrame([(1,), (2,), (3,)], "roll_no long")
    subj = spark.createDataFrame([
        (1, "Maths", 50.0, 1), (1, "Physics", 30.0, 2), (2, "Maths", 0.0, 0),
        (4, "History", 90.0, 0)], "roll_no long, subject string, mean_score double, attempts long")
    got = {r.roll_no: r for r in rules.assessment_summary(roster, subj).collect()}
    # Three subjects are known overall.
    assert (got[1].avg_all_marks, got[1].total_failed_attempts, got[1].marks_below_40) \
        == (40.0, 3, 2)
    assert (got[2].avg_all_marks, got[2].marks_below_40) == (0.0, 3)
    assert (got[3].avg_all_marks, got[3].total_failed_attempts, got[3].marks_below_40) \
        == (0.0, 0, 3)
    assert 4 not in got
