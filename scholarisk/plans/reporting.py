"""Dashboard, cohort, alert and audit jobs over the tables in a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarisk.config import DEFAULT_AS_OF
from scholarisk.operators import alerts, cleaning, reports
from scholarisk.plans import inputs
from scholarisk.plans.rule_path import scored_students
from scholarisk.session import scratch_path
from scholarisk.sources.tables import read_table


def format_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rule-risk report as display text."""
    return reports.format_report(scored_students(spark, base_dir))


def student_options_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Picker labels for every roster student."""
    return reports.student_options(inputs.roster(spark, base_dir))


def student_detail_job(spark: SparkSession, base_dir: str, roll_no: int | None = None) -> DataFrame:
    """One student's rule-risk report row (default: the smallest roll number)."""
    return reports.student_detail(scored_students(spark, base_dir), roll_no)


def fee_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid and unpaid fee shares, two rows per student."""
    return reports.fee_split(inputs.student_master(spark, base_dir))


def risk_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four rule factors per student as rows."""
    return reports.risk_profile(scored_students(spark, base_dir))


def grade_spread_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each student's scores by subject, or average against the pass mark."""
    return reports.grade_spread(inputs.student_master(spark, base_dir),
                                inputs.assessment_scores(spark, base_dir))


def marks_by_tier_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot statistics of average marks per rule tier."""
    scored = scored_students(spark, base_dir).select("roll_no", "risk_tier", "avg_all_marks")
    return reports.marks_by_tier(scored.checkpoint())  # read for the quartiles and for the extremes


def cohort_risk_summary_job(spark: SparkSession, base_dir: str,
                            as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rule risk per department and batch."""
    return reports.cohort_risk_summary(scored_students(spark, base_dir, as_of=as_of))


def attendance_trend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running attendance per student in date order."""
    return reports.attendance_trend(inputs.attendance_cells(spark, base_dir))


def subject_failure_rates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marks, mean and failure share per subject and exam."""
    return reports.subject_failure_rates(inputs.exam_marks_long(spark, base_dir))


def daily_attendance_rates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Institution-wide attendance per day."""
    return reports.daily_attendance_rates(inputs.attendance_cells(spark, base_dir))


def late_mark_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late attendance entries per school day."""
    return reports.late_mark_audit(
        cleaning.parse_attendance(read_table(spark, base_dir, "attendance_marks")))


def approx_mark_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate mark deciles and quartiles per subject."""
    return reports.approx_mark_quantiles(inputs.exam_marks_long(spark, base_dir))


def approx_daily_attenders_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct present students per day."""
    return reports.approx_daily_attenders(inputs.attendance_cells(spark, base_dir))


def parent_contacts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parent address and deliverability per roster student."""
    return alerts.parent_contacts(inputs.roster(spark, base_dir))


def _outbox(spark: SparkSession, base_dir: str, limit: int | None) -> DataFrame:
    return alerts.alert_outbox(scored_students(spark, base_dir),
                               alerts.parent_contacts(inputs.roster(spark, base_dir)), limit)


def alert_outbox_job(spark: SparkSession, base_dir: str, limit: int | None = None,
                     output_dir: str | None = None) -> DataFrame:
    """Write the alert outbox table and return it; nothing is sent."""
    target = output_dir or scratch_path(spark, "alert-outbox")
    _outbox(spark, base_dir, limit).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def alert_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outbox alerts with and without a usable parent address."""
    return alerts.alert_summary(_outbox(spark, base_dir, None))
