"""Reports on small made-up rows: nulls, refusals, ranks and running totals."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from scholarisk.config import RuleConfig
from scholarisk.operators import reports, rules
from scholarisk.plans import reporting
from scholarisk.sources.tables import SCHEMAS
from scholarisk.sources.validation import InvalidUploadError

MASTER = ("roll_no long, name string, department string, batch string, attendance_ratio double, avg_all_marks double, "
          "total_failed_attempts long, marks_below_40 int, fee_paid_ratio double, payment_delay_days int")


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(1, "A", "x", "1", 0.1, 5.0, 9, 5, 0.0, 90), (2, "B", "x", "1", 1.0, 90.0, 0, 0, 1.0, 0), (3, "C", "x", "1", 0.1, 5.0, 9, 5, 0.0, 90)]
    return rules.rule_risk(spark.createDataFrame(rows, MASTER))


def test_a_subject_with_only_null_marks_keeps_its_row(spark):
    marks = spark.createDataFrame([(1, "Art", "MST1", None), (1, "Art", "MST2", 30), (2, "Art", "MST2", 50)], "roll_no long, subject string, exam string, mark int")
    got = {r["exam"]: tuple(r)[2:] for r in reports.subject_failure_rates(marks).collect()}
    assert got == {"MST1": (0, 0, None, 0, None), "MST2": (2, 2, 40.0, 1, 0.5)}


@pytest.mark.parametrize("job", [reporting.risk_profile_job, reporting.marks_by_tier_job, reporting.cohort_risk_summary_job])
def test_reports_refuse_unusable_uploads(spark, tmp_path, job):
    for name in ("roster", "fee_bills", "assessment_scores"):  # attendance is missing
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(InvalidUploadError, match="attendance_marks"):
        job(spark, str(tmp_path))


def test_student_detail_has_the_rank_of_the_full_report(scored):
    ranks = {r["roll_no"]: r["risk_rank"] for r in rules.rank_by_rule_risk(scored).collect()}
    assert ranks == {1: 1, 3: 2, 2: 3}
    assert {roll: reports.student_detail(scored, roll).first()["risk_rank"] for roll in ranks} == ranks
    assert reports.student_detail(scored).first()["roll_no"] == 1
    assert reports.student_detail(scored, 99).count() == 0


def test_report_as_text(scored):
    row = reports.format_report(scored.where("roll_no = 2")).first()
    assert (row["risk_percentage_text"], row["risk_score_text"], row["attendance_text"], row["fee_ratio_text"]) == ("0.0%", "0.00", "100.0%", "1.00")


def test_trend_runs_in_date_order(spark):
    cells = [(1, dt.date(2025, 1, day), int(day != 2)) for day in (3, 1, 2)]
    trend = reports.attendance_trend(spark.createDataFrame(cells, "roll_no long, day date, present int")).orderBy("day").collect()
    assert [(r["present_so_far"], r["days_so_far"]) for r in trend] == [(1, 1), (1, 2), (2, 3)]


def test_any_number_of_configurations(spark, monkeypatch):
    monkeypatch.setattr(rules, "CONFIGS_PER_PASS", 7)
    one = RuleConfig()
    table = spark.range(40).select(F.col("id").alias("config_id"), *[F.lit(getattr(one, c)).alias(c) for c in SCHEMAS["rule_configs"].fieldNames()[1:]])
    blocks = list(rules.config_blocks(table))
    assert len(blocks) > 1 and sorted(c.config_id for b in blocks for c in b) == list(range(40))
