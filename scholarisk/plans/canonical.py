"""Jobs that write the canonical tables other jobs read.

Each writes its table under ``output_dir`` (by default a fresh folder in the
session's checkpoint folder) and returns the written table, so later stages
read files instead of re-running the cleaning lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scholarisk.operators.cleaning import (quarantined_assessment_scores,
                                          quarantined_attendance)
from scholarisk.plans import inputs
from scholarisk.session import scratch_path
from scholarisk.sources.tables import read_table


def _write(spark: SparkSession, df: DataFrame, label: str, output_dir: str | None) -> DataFrame:
    target = output_dir or scratch_path(spark, label)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def clean_roster_job(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Canonical roster: latest row per roll number, tidy addresses, parsed birth dates."""
    return _write(spark, inputs.roster(spark, base_dir), "roster", output_dir)


def clean_exam_marks_job(spark: SparkSession, base_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """Long exam marks: one row per student, subject sheet row and exam."""
    return _write(spark, inputs.exam_marks_long(spark, base_dir), "exam-marks", output_dir)


def clean_attendance_job(spark: SparkSession, base_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """Attendance cells, with unparseable day labels written to a quarantine folder."""
    target = output_dir or scratch_path(spark, "attendance-cells")
    quarantined_attendance(read_table(spark, base_dir, "attendance_marks")).write.mode(
        "errorifexists").parquet(target + "-quarantine")
    return _write(spark, inputs.attendance_cells(spark, base_dir), "attendance-cells", target)


def clean_assessment_scores_job(spark: SparkSession, base_dir: str,
                                output_dir: str | None = None) -> DataFrame:
    """Numeric generic scores, with unusable score rows written to a quarantine folder."""
    target = output_dir or scratch_path(spark, "assessment-scores")
    quarantined_assessment_scores(read_table(spark, base_dir, "assessment_scores")).write.mode(
        "errorifexists").parquet(target + "-quarantine")
    return _write(spark, inputs.assessment_scores(spark, base_dir), "assessment-scores", target)


def clean_fee_bills_job(spark: SparkSession, base_dir: str,
                        output_dir: str | None = None) -> DataFrame:
    """Canonical bills: latest export per bill with parsed dates."""
    return _write(spark, inputs.fee_bills(spark, base_dir), "fee-bills", output_dir)
