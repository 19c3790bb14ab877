"""Jobs that follow students over time and check the data behind their scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarisk.operators import drift, identity, replay, sheets, signals
from scholarisk.plans import inputs
from scholarisk.plans.model_features import model_feature_table_job
from scholarisk.plans.sheets import roster_sheet_import_job, uploaded_lines
from scholarisk.session import scratch_path
from scholarisk.sources.tables import read_table
from scholarisk.sources.validation import require_valid


def absence_streaks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each student's runs of absence, to call before they grow long."""
    return signals.absence_streaks(inputs.attendance_cells(spark, base_dir))


def attendance_outliers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Odd days of a class or the institution: a trip, a strike or a sheet filled in wrongly."""
    return signals.attendance_outliers(inputs.attendance_cells(spark, base_dir), inputs.roster(spark, base_dir))


def alert_followup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether students did better after an alert to their parents."""
    return signals.alert_followup(read_table(spark, base_dir, "sent_alerts"), inputs.attendance_cells(spark, base_dir),
                                  signals.usable_tests(read_table(spark, base_dir, "class_tests")))


def period_attenders_job(spark: SparkSession, base_dir: str, summaries_dir: str | None = None) -> DataFrame:
    """Students who attended between any two weeks; the daily summaries are stored and can be used again."""
    path = summaries_dir or scratch_path(spark, "daily-attenders")
    signals.daily_summaries(inputs.attendance_cells(spark, base_dir)).write.parquet(path)
    return signals.attenders_of_spans(spark.read.parquet(path))


def sheet_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uploaded cells that contradict stored values, to settle before they are loaded."""
    return sheets.sheet_conflicts(uploaded_lines(spark, base_dir, ("sheets", "resent_sheets"), ("sheet_rows", "resent_rows")),
                                  inputs.attendance_cells(spark, base_dir), inputs.exam_marks_long(spark, base_dir))


def double_students_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students who are probably enrolled twice."""
    return identity.double_students(inputs.roster(spark, base_dir))


def households_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students of one family, so that it gets one message."""
    columns = ("roll_no", "parent_email", "contact_no")
    stored = read_table(spark, base_dir, "roster").select(*columns)
    return identity.households(stored.unionByName(roster_sheet_import_job(spark, base_dir).select(*columns)))


def feature_drift_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which model features differ between the students with a known outcome and all others."""
    known = read_table(spark, base_dir, "dropout_outcomes").select(F.col("roll_no").alias("_known")).distinct()
    rows = model_feature_table_job(spark, base_dir).join(known, F.col("roll_no") == F.col("_known"), "left")
    return drift.feature_drift(rows.withColumn("training", F.col("_known").isNotNull()).drop("roll_no", "_known"))


def early_warning_replay_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How early in the term the rules would have warned of the dropouts."""
    tables = {t: read_table(spark, base_dir, t) for t in ("roster", "attendance_marks", "fee_bills", "class_tests")}
    require_valid(spark, {**tables, "assessment_scores": tables["class_tests"]})
    return replay.early_warning_replay(inputs.roster(spark, base_dir), tables["attendance_marks"], signals.usable_tests(tables["class_tests"]),
                                       inputs.fee_bills(spark, base_dir), read_table(spark, base_dir, "dropout_outcomes"))
