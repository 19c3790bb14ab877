"""Model-path feature jobs over the tables in a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from scholarisk.config import DEFAULT_AS_OF
from scholarisk.operators import cleaning, features
from scholarisk.plans import inputs
from scholarisk.session import scratch_path
from scholarisk.sources.tables import read_table

_WRITTEN: dict[tuple, str] = {}  # feature tables of this application


def failed_attempts_by_subject_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per student and subject, exam marks below the pass mark."""
    return features.failed_attempts_by_subject(inputs.exam_marks_long(spark, base_dir))


def mark_statistics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per student summary of all exam marks."""
    return features.mark_statistics(inputs.exam_marks_long(spark, base_dir))


def failure_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per student failed exams, failing subjects and failure rate."""
    marks = inputs.exam_marks_long(spark, base_dir)
    return features.failure_profile(features.failed_attempts_by_subject(marks),
                                    inputs.exam_subject_count(spark, base_dir))


def best_of_two_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per student summary of the sheets' best-of-two marks."""
    return features.best_of_two_features(
        cleaning.exam_sheet_rows(read_table(spark, base_dir, "exam_marks")))


def fee_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per bill paid ratio, balance and timeliness flags."""
    return features.fee_features(inputs.fee_bills(spark, base_dir))


def attendance_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per student daily attendance percentage with low flags."""
    return features.attendance_features(inputs.attendance_cells(spark, base_dir))


def monthly_attendance_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per student mean monthly attendance percentage with low flags."""
    return features.monthly_attendance_summary(read_table(spark, base_dir, "monthly_attendance"))


def demographic_features_job(spark: SparkSession, base_dir: str,
                             as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per roster student age, contact length, e-mail domains and female flag."""
    return features.demographic_features(inputs.roster(spark, base_dir), as_of)


def marks_wide_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide row per student: a column per subject and exam."""
    return features.marks_wide(inputs.exam_marks_long(spark, base_dir))


def failures_by_subject_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per student with a failed-exam count per subject."""
    return features.failures_by_subject(failed_attempts_by_subject_job(spark, base_dir))


def model_feature_table_job(spark: SparkSession, base_dir: str,
                            as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The model path's 28 features for every student with marks.

    The table is written to the shared folder once per application and version of
    its inputs; training and scoring read it there.
    """
    key = (spark.sparkContext.applicationId, base_dir, as_of,
           inputs.version(spark, base_dir, ("exam_marks", "fee_bills", "attendance_marks", "roster")))
    if key not in _WRITTEN:
        target = scratch_path(spark, "model-features")
        features.model_feature_table(
            features.student_mark_summary(inputs.exam_marks_long(spark, base_dir),
                                          inputs.exam_subject_count(spark, base_dir)),
            features.fee_features(inputs.fee_bills(spark, base_dir)),
            features.attendance_features(inputs.attendance_cells(spark, base_dir)),
            features.demographic_features(inputs.roster(spark, base_dir), as_of)).write.parquet(target)
        _WRITTEN[key] = target
    return spark.read.parquet(_WRITTEN[key])
