"""Shared building blocks of the jobs: canonical tables read from a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from scholarisk.config import DEFAULT_AS_OF
from scholarisk.operators import cleaning, rules
from scholarisk.sources.tables import read_table, table_path


def roster(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_roster(read_table(spark, base_dir, "roster"))


def attendance_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_attendance(read_table(spark, base_dir, "attendance_marks"))


def exam_subject_count(spark: SparkSession, base_dir: str) -> int:
    """Number of distinct subjects in the exam sheets."""
    return cleaning.count_exam_subjects(read_table(spark, base_dir, "exam_marks"))


def exam_marks_long(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_exam_marks(read_table(spark, base_dir, "exam_marks"))


def assessment_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_assessment_scores(read_table(spark, base_dir, "assessment_scores"))


def fee_bills(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_fee_bills(read_table(spark, base_dir, "fee_bills"))


def master_of(raw_roster: DataFrame, marks: DataFrame, raw_scores: DataFrame, bills: DataFrame,
              as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The rule path's master table from raw roster, marks and scores, and canonical bills."""
    students = cleaning.clean_roster(raw_roster)
    subjects = rules.subject_scores(cleaning.clean_assessment_scores(raw_scores))
    return rules.student_master(
        students, rules.attendance_ratio(cleaning.clean_attendance(marks)),
        rules.assessment_summary(students, subjects, cleaning.count_score_subjects(raw_scores)),
        rules.fee_ledger(bills, as_of))


def student_master(spark: SparkSession, base_dir: str,
                   as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The rule path's master table for the roster in ``base_dir``."""
    roster_rows, marks, scores = (read_table(spark, base_dir, t) for t in ("roster", "attendance_marks", "assessment_scores"))
    return master_of(roster_rows, marks, scores, fee_bills(spark, base_dir), as_of)


def version(spark: SparkSession, base_dir: str, names: tuple[str, ...]) -> tuple:
    """Changes whenever one of the tables is written anew; says nothing about their content."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for name in names:
        at = path(table_path(base_dir, name))
        fs = at.getFileSystem(conf)
        found.append((fs.getFileStatus(at).getModificationTime(), fs.getContentSummary(at).getLength()))
    return tuple(found)
