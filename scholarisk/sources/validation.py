"""Upload checks that gate the scoring jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from scholarisk.sources.tables import REQUIRED_COLUMNS, read_raw

UPLOAD_TABLES = ("roster", "attendance_marks", "fee_bills", "exam_marks", "assessment_scores")


class InvalidUploadError(ValueError):
    """Raised when the uploaded inputs cannot feed a scoring job."""


def validate_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per upload table: rows, required columns present, table usable.

    ``all_ok`` holds when roster, attendance and fees are usable and at least
    one of the exam and generic score sheets is.  Only file footers and row
    counts are read.
    """
    tables = {}
    for name in UPLOAD_TABLES:
        try:
            tables[name] = read_raw(spark, base_dir, name)
        except AnalysisException:
            continue
    return validate_tables(spark, tables)


def validate_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """The same checks on tables that are already at hand; one that is missing has no rows."""
    checks = []
    for name in UPLOAD_TABLES:
        raw = tables.get(name)
        has_columns = raw is not None and {c.lower() for c in raw.columns} >= set(REQUIRED_COLUMNS[name])
        row_count = raw.count() if raw is not None else 0
        checks.append((name, row_count, has_columns, has_columns and row_count > 0))
    ok = {name: table_ok for name, _, _, table_ok in checks}
    all_ok = (ok["roster"] and ok["attendance_marks"] and ok["fee_bills"]
              and (ok["exam_marks"] or ok["assessment_scores"]))
    return spark.createDataFrame(
        [(n, c, h, t, all_ok) for n, c, h, t in checks],
        "table_name string, row_count bigint, has_columns boolean, table_ok boolean, "
        "all_ok boolean")


def _stop_unless_valid(checks: DataFrame) -> None:
    report = checks.collect()
    if not report[0]["all_ok"]:
        bad = [f"{r['table_name']} (rows={r['row_count']}, columns={r['has_columns']})"
               for r in report if not r["table_ok"]]
        raise InvalidUploadError("uploads are not usable: " + ", ".join(bad))


def require_valid(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Stop a job with a clear error when its tables cannot be scored."""
    _stop_unless_valid(validate_tables(spark, tables))


def require_valid_uploads(spark: SparkSession, base_dir: str) -> None:
    """Stop a dependent job with a clear error when the uploads are not usable."""
    _stop_unless_valid(validate_uploads(spark, base_dir))
