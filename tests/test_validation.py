"""Scoring stops with a clear error when an input is empty."""

import os

import pytest

from scholarisk.plans.catalog import JOBS
from scholarisk.sources.tables import SCHEMAS
from scholarisk.sources.validation import InvalidUploadError


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory):
    at = tmp_path_factory.mktemp("empty-attendance")
    for name in SCHEMAS:
        table = spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
        (table.where("false") if name == "attendance_marks" else table).write.parquet(str(at / f"{name}.parquet"))
    return str(at)


@pytest.mark.parametrize("name", ["rule_risk_report", "rule_risk_scores", "rule_config_sweep", "scoring_backtest", "score_students_with_model",
                                  "early_warning_replay"])
def test_no_scores_without_attendance(spark, folder, name):
    with pytest.raises(InvalidUploadError, match="attendance_marks"):
        JOBS[name](spark, folder)
