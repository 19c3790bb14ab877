"""Model path: per-student academic, fee, attendance and demographic features.

Inputs are the canonical long tables of :mod:`scholarisk.operators.cleaning`.
Aggregates are keyed by ``roll_no`` (or ``bill_no`` for fees); the feature
table joins them on ``roll_no`` alone, so a misspelt name never splits a
student.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarisk.config import DEFAULT_AS_OF, EXAMS, PASS_MARK, SUBJECTS
from scholarisk.functions.parsing import email_domain, safe_ratio

LOW_ATTENDANCE = 75.0
VERY_LOW_ATTENDANCE = 60.0
SEVERE_DELAY_DAYS = 30


def failed_attempts_by_subject(marks: DataFrame, pass_mark: float = PASS_MARK) -> DataFrame:
    """Per student and subject: marks below the pass mark and non-null marks."""
    return (marks.groupBy("roll_no", "subject")
            .agg(F.count_if(F.col("mark") < pass_mark).alias("failed_attempts"),
                 F.count("mark").alias("marks")))


def mark_statistics(marks: DataFrame) -> DataFrame:
    """Per student over all non-null marks: mean, extremes, spread and weak-mark counts."""
    return (marks.groupBy("roll_no")
            .agg(F.avg("mark").alias("avg_all_marks"),
                 F.min("mark").alias("min_all_marks"),
                 F.max("mark").alias("max_all_marks"),
                 F.stddev_samp("mark").alias("std_all_marks"),
                 F.count_if(F.col("mark") < PASS_MARK).alias("marks_below_40"),
                 F.count_if(F.col("mark") < 60).alias("marks_below_60"))
            .withColumn("consistency_score", 1.0 / (1.0 + F.col("std_all_marks"))))


MARK_SUMMARY_COLUMNS = (
    "avg_all_marks", "min_all_marks", "max_all_marks", "std_all_marks", "marks_below_40",
    "marks_below_60", "consistency_score", "total_failed_attempts", "subjects_with_failures",
    "max_failed_in_subject", "failure_rate")


def student_mark_summary(marks: DataFrame, n_subjects: int,
                         pass_mark: float = PASS_MARK) -> DataFrame:
    """Mark statistics and failure profile per student from one pass over the marks.

    Marks are first reduced per (student, subject) to counts, sums, sums of
    squares and extremes, then per student; the sample deviation comes from
    those sums.  Both feature groups thus share one scan and two shuffles
    instead of two scans and a join.
    """
    m = F.col("mark")
    per_subject = (marks.groupBy("roll_no", "subject")
                   .agg(F.count(m).alias("n"), F.sum(m).alias("s"), F.sum(m * m).alias("ss"),
                        F.min(m).alias("lo"), F.max(m).alias("hi"),
                        F.count_if(m < pass_mark).alias("failed"),
                        F.count_if(m < 60).alias("below_60")))
    per_student = (per_subject.groupBy("roll_no")
                   .agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("ss").alias("ss"),
                        F.min("lo").alias("min_all_marks"), F.max("hi").alias("max_all_marks"),
                        F.sum("failed").cast("long").alias("total_failed_attempts"),
                        F.sum("below_60").cast("long").alias("marks_below_60"),
                        F.count_if(F.col("failed") > 0).cast("int").alias("subjects_with_failures"),
                        F.max("failed").alias("max_failed_in_subject")))
    n, total, squares = F.col("n"), F.col("s"), F.col("ss")
    variance = F.greatest(F.lit(0.0), (squares - total * total / n) / (n - 1))
    std = F.when(n >= 2, F.sqrt(variance))
    return per_student.select(
        "roll_no",
        F.when(n > 0, total / n).alias("avg_all_marks"),
        "min_all_marks", "max_all_marks", std.alias("std_all_marks"),
        F.col("total_failed_attempts").alias("marks_below_40"), "marks_below_60",
        (1.0 / (1.0 + std)).alias("consistency_score"),
        "total_failed_attempts", "subjects_with_failures", "max_failed_in_subject",
        (F.col("total_failed_attempts") / F.lit(3.0 * n_subjects)).alias("failure_rate"))


def failure_profile(by_subject: DataFrame, n_subjects: int) -> DataFrame:
    """Per student: failed exams, subjects with a failure, worst subject, failure rate.

    The rate divides by three exams for every subject loaded (``n_subjects``),
    not only the student's own subjects.
    """
    return (by_subject.groupBy("roll_no")
            .agg(F.sum("failed_attempts").cast("long").alias("total_failed_attempts"),
                 F.count_if(F.col("failed_attempts") > 0).cast("int")
                 .alias("subjects_with_failures"),
                 F.max("failed_attempts").alias("max_failed_in_subject"))
            .withColumn("failure_rate",
                        F.col("total_failed_attempts") / F.lit(3.0 * n_subjects)))


def best_of_two_features(sheet_rows: DataFrame) -> DataFrame:
    """Per student over the sheets' best-of-two marks: mean, minimum, weak and strong counts."""
    return (sheet_rows.groupBy("roll_no")
            .agg(F.avg("best_of_2").alias("avg_best_of_two"),
                 F.min("best_of_2").alias("min_best_of_two"),
                 F.count_if(F.col("best_of_2") < PASS_MARK).alias("best_of_two_below_40"),
                 F.count_if(F.col("best_of_2") > 80).alias("best_of_two_above_80")))


def fee_features(bills: DataFrame) -> DataFrame:
    """Per bill: paid ratio, balance, signed payment delay and timeliness flags."""
    delay = F.datediff("payment_date", "last_date")
    return bills.select(
        "bill_no", "roll_no",
        safe_ratio(F.col("paid_fee"), F.col("total_fee")).alias("fee_paid_ratio"),
        (F.col("total_fee") - F.col("paid_fee")).alias("fee_balance"),
        safe_ratio(F.col("total_fee") - F.col("paid_fee"), F.col("total_fee"))
        .alias("fee_balance_ratio"),
        delay.alias("payment_delay_days"),
        F.when(delay <= 0, 1).otherwise(0).alias("payment_on_time"),
        F.when(delay > 0, 1).otherwise(0).alias("payment_delayed"),
        F.when(delay > SEVERE_DELAY_DAYS, 1).otherwise(0).alias("severely_delayed"))


def _attendance_flags(pct: F.Column) -> list:
    return [F.when(pct < LOW_ATTENDANCE, 1).otherwise(0).alias("low_attendance"),
            F.when(pct < VERY_LOW_ATTENDANCE, 1).otherwise(0).alias("very_low_attendance")]


def attendance_features(cells: DataFrame) -> DataFrame:
    """Per student: daily attendance percentage, low and very-low flags, and as a fraction."""
    pct = (100.0 * F.col("present_days") / F.col("days"))
    per_student = (cells.groupBy("roll_no")
                   .agg(F.count(F.lit(1)).alias("days"), F.sum("present").alias("present_days")))
    return per_student.select(
        "roll_no", pct.alias("attendance_percentage"), *_attendance_flags(pct),
        (pct / 100.0).alias("attendance_trend"))


def monthly_attendance_summary(monthly: DataFrame) -> DataFrame:
    """Per student: months reported and mean monthly attendance percentage with flags."""
    pct = F.col("attendance_percentage")
    per_student = (monthly.select("roll_no", "name", "month", "attendance_pct").dropDuplicates()
                   .groupBy("roll_no")
                   .agg(F.countDistinct("month").alias("months"),
                        F.avg("attendance_pct").alias("attendance_percentage")))
    return per_student.select("roll_no", "months", "attendance_percentage",
                              *_attendance_flags(pct))


def demographic_features(students: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per roster student: age at ``as_of``, contact length, e-mail domains, female flag."""
    return students.select(
        "roll_no", "gender",
        F.floor(F.datediff(F.lit(as_of), F.col("dob")) / 365).cast("int").alias("age"),
        F.length("contact_no").cast("int").alias("contact_length"),
        email_domain("student_email").alias("email_domain"),
        F.when(F.col("gender") == "Female", 1).otherwise(0).alias("is_female"),
        email_domain("parent_email").alias("parent_email_domain"))


def marks_wide(marks: DataFrame) -> DataFrame:
    """One row per student with a column per subject and exam (greatest mark)."""
    keys = [f"{e.lower()}_{s.lower()}" for s in SUBJECTS for e in EXAMS]
    keyed = marks.withColumn(
        "_col", F.concat(F.lower("exam"), F.lit("_"), F.lower("subject")))
    return keyed.groupBy("roll_no").pivot("_col", keys).agg(F.max("mark"))


def failures_by_subject(by_subject: DataFrame) -> DataFrame:
    """One row per student with a failed-exam count column per subject."""
    keyed = by_subject.withColumn("_col", F.concat(F.lit("failed_in_"), F.lower("subject")))
    return (keyed.groupBy("roll_no")
            .pivot("_col", [f"failed_in_{s.lower()}" for s in SUBJECTS])
            .agg(F.max("failed_attempts")))


FEATURE_COLUMNS = (
    "avg_all_marks", "min_all_marks", "max_all_marks", "std_all_marks", "marks_below_40",
    "marks_below_60", "consistency_score", "total_failed_attempts", "subjects_with_failures",
    "max_failed_in_subject", "failure_rate", "fee_paid_ratio", "fee_balance",
    "fee_balance_ratio", "payment_delay_days", "payment_on_time", "payment_delayed",
    "severely_delayed", "attendance_percentage", "low_attendance", "very_low_attendance",
    "attendance_trend", "gender", "age", "contact_length", "email_domain", "is_female",
    "parent_email_domain")

CATEGORICAL_FEATURES = ("gender", "email_domain", "parent_email_domain")
NUMERIC_FEATURES = tuple(c for c in FEATURE_COLUMNS if c not in CATEGORICAL_FEATURES)


def model_feature_table(marks_summary: DataFrame, fees: DataFrame, attendance: DataFrame,
                        demographics: DataFrame) -> DataFrame:
    """The 28 model features per student with marks; one row per fee bill.

    ``marks_summary`` is :func:`student_mark_summary`.  Students with marks
    drive the table; missing fee, attendance or roster rows leave null columns.
    """
    return (marks_summary.join(fees.drop("bill_no"), "roll_no", "left")
            .join(attendance, "roll_no", "left")
            .join(demographics, "roll_no", "left")
            .select("roll_no", *FEATURE_COLUMNS))
