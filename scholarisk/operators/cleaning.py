"""Canonical tables built from raw sheet rows.

Every "latest row per key" choice is an aggregate (``max`` over a struct
whose first fields are the ordering), not a window: the aggregate combines
map-side, so a key that holds a large share of all rows (a shared kiosk roll
number, a bill exported many times) is reduced before the shuffle instead of
landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarisk.functions.parsing import (BIRTH_DATE_FORMATS, DAY_LABEL_FORMATS,
                                          FEE_DATE_FORMATS, blank_to_null,
                                          canonical_subject, decimal_or_null,
                                          parse_date, presence_flag)

ROSTER_COLUMNS = ("roll_no", "name", "gender", "student_email", "parent_email", "contact_no",
                  "parent_name", "dob", "department", "batch", "section", "updated_at")


def _latest_per_key(df: DataFrame, key: str, order: list[str], payload: list[str]) -> DataFrame:
    """One row per ``key``: the row greatest on ``order`` then on ``payload``."""
    fields = [*order, *[c for c in payload if c not in order]]
    return (df.groupBy(key)
            .agg(F.max(F.struct(*fields)).alias("_row"))
            .select(key, *[F.col(f"_row.{c}").alias(c) for c in fields]))


def clean_roster(roster: DataFrame) -> DataFrame:
    """Latest row per roll number with tidy addresses and parsed birth dates.

    The latest row has the greatest ``updated_at``, ties going to the
    greatest name.  Addresses are trimmed, an empty address is null, and
    ``dob`` is the first day-first or ISO layout that gives a real date.
    """
    payload = [c for c in ROSTER_COLUMNS if c not in ("roll_no",)]
    latest = _latest_per_key(roster, "roll_no", ["updated_at", "name"], payload)
    return latest.select(
        "roll_no", "name", "gender",
        blank_to_null("student_email").alias("student_email"),
        blank_to_null("parent_email").alias("parent_email"),
        "contact_no", "parent_name",
        parse_date("dob", BIRTH_DATE_FORMATS).alias("dob"),
        "department", "batch", "section", "updated_at")


def exam_sheet_rows(exam_marks: DataFrame) -> DataFrame:
    """Subject-sheet rows with the subject name made canonical, exact repeats once.

    The student's name is ignored, so a second spelling never doubles a row.
    """
    return (exam_marks
            .select("roll_no", canonical_subject("subject").alias("subject"),
                    "mst1", "mst2", "mst3", "best_of_2", "failed_attempts")
            .dropDuplicates())


def count_exam_subjects(exam_marks: DataFrame) -> int:
    """Distinct canonical subjects among raw exam rows (removing repeats changes nothing)."""
    return int(exam_marks.select(canonical_subject("subject").alias("subject"))
               .agg(F.countDistinct("subject")).first()[0])


def count_score_subjects(assessment_scores: DataFrame) -> int:
    """Distinct canonical subjects among raw score rows with a usable score."""
    usable = assessment_scores.filter(decimal_or_null("score").isNotNull())
    return int(usable.select(canonical_subject("subject").alias("subject"))
               .agg(F.countDistinct("subject")).first()[0])


def clean_exam_marks(exam_marks: DataFrame) -> DataFrame:
    """Long marks: three rows (MST1, MST2, MST3) per sheet row, null marks kept."""
    sheets = exam_sheet_rows(exam_marks)
    exams = F.array(*[
        F.struct(F.lit(f"MST{i}").alias("exam"), F.col(f"mst{i}").cast("double").alias("mark"))
        for i in (1, 2, 3)])
    return sheets.select("roll_no", "subject", F.inline(exams))


def parse_attendance(attendance_marks: DataFrame) -> DataFrame:
    """Raw marks with ``day`` parsed from the day label and ``present`` as 1 or 0."""
    return attendance_marks.select(
        "roll_no", "name", "day_label", "status", "recorded_at",
        parse_date("day_label", DAY_LABEL_FORMATS).alias("day"),
        presence_flag("status").alias("present"))


def latest_mark_key(recorded_at: F.Column, present: F.Column) -> F.Column:
    """One long that orders marks by ``recorded_at``, then present over absent.

    Twice the microseconds plus the 0/1 flag: ``max`` of it picks the latest
    mark with a plain (hash-aggregated, code-generated) long maximum.
    """
    return F.unix_micros(recorded_at) * 2 + present.cast("long")


def unpack_latest_mark(key: F.Column) -> tuple[F.Column, F.Column]:
    """(present, recorded_at) from a :func:`latest_mark_key` value."""
    return (key.bitwiseAND(F.lit(1)).cast("int"),
            F.timestamp_micros(F.shiftright(key, 1)))


def attendance_cells(parsed: DataFrame) -> DataFrame:
    """One cell per (roll_no, day) from parsed marks whose day label is a date.

    The mark with the greatest ``recorded_at`` decides, present winning a
    tie; ``mark_rows`` counts every input row of the cell.
    """
    # Cells without a day are dropped last: a filter before would parse every label twice.
    cells = (parsed.groupBy("roll_no", "day")
             .agg(F.max(latest_mark_key(F.col("recorded_at"), F.col("present"))).alias("_key"),
                  F.count(F.lit(1)).alias("mark_rows"), F.count("day").alias("_dated"))
             .filter("_dated > 0"))
    present, recorded_at = unpack_latest_mark(F.col("_key"))
    return cells.select("roll_no", "day", present.alias("present"), "mark_rows",
                        recorded_at.alias("recorded_at"))


def clean_attendance(attendance_marks: DataFrame) -> DataFrame:
    """Attendance cells: one per student and school day, latest mark winning."""
    return attendance_cells(parse_attendance(attendance_marks))


def quarantined_attendance(attendance_marks: DataFrame) -> DataFrame:
    """Raw marks whose day label is not a date in any accepted layout."""
    return (parse_attendance(attendance_marks).filter(F.col("day").isNull())
            .select("roll_no", "name", "day_label", "status", "recorded_at"))


def _distinct_scores(assessment_scores: DataFrame) -> DataFrame:
    return (assessment_scores.select("roll_no", "subject", "assessment", "score", "attempts")
            .dropDuplicates())


def clean_assessment_scores(assessment_scores: DataFrame) -> DataFrame:
    """Generic score rows with numeric scores; exact repeats count once.

    Rows whose score is not a plain decimal number (AB, -, blank, null) are
    left out; see :func:`quarantined_assessment_scores`.  Null attempts are 0.
    """
    return (_distinct_scores(assessment_scores)
            .select("roll_no", canonical_subject("subject").alias("subject"), "assessment",
                    decimal_or_null("score").alias("score"),
                    F.coalesce(F.col("attempts"), F.lit(0)).cast("int").alias("attempts"))
            .filter(F.col("score").isNotNull()))


def quarantined_assessment_scores(assessment_scores: DataFrame) -> DataFrame:
    """Distinct raw score rows without a usable numeric score."""
    return _distinct_scores(assessment_scores).filter(decimal_or_null("score").isNull())


def clean_fee_bills(fee_bills: DataFrame) -> DataFrame:
    """Latest export of each bill, missing amounts as 0 and dates parsed."""
    latest = _latest_per_key(
        fee_bills, "bill_no", ["exported_at"],
        ["roll_no", "name", "total_fee", "paid_fee", "last_date", "payment_date"])
    return latest.select(
        "bill_no", "roll_no", "name",
        F.coalesce(F.col("total_fee"), F.lit(0)).cast("long").alias("total_fee"),
        F.coalesce(F.col("paid_fee"), F.lit(0)).cast("long").alias("paid_fee"),
        parse_date("last_date", FEE_DATE_FORMATS).alias("last_date"),
        parse_date("payment_date", FEE_DATE_FORMATS).alias("payment_date"),
        "exported_at")
