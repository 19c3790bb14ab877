"""Input tables of the risk jobs, read from Parquet with declared schemas.

Each table is one Parquet dataset named after it under a base folder
(``{base}/{name}.parquet``).  Column names are matched without regard to
case and cast to the declared types, so a sheet exported with ``Roll_No``
or an ``int`` roll number reads the same.  Only the columns a plan uses are
read: the projection reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "roster": T.StructType([
        T.StructField("roll_no", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("student_email", T.StringType()),
        T.StructField("parent_email", T.StringType()),
        T.StructField("contact_no", T.StringType()),
        T.StructField("parent_name", T.StringType()),
        T.StructField("dob", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("batch", T.StringType()),
        T.StructField("section", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]),
    "exam_marks": T.StructType([
        T.StructField("roll_no", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("mst1", T.IntegerType()),
        T.StructField("mst2", T.IntegerType()),
        T.StructField("mst3", T.IntegerType()),
        T.StructField("best_of_2", T.DoubleType()),
        T.StructField("failed_attempts", T.IntegerType()),
    ]),
    "assessment_scores": T.StructType([
        T.StructField("roll_no", T.LongType()),
        T.StructField("subject", T.StringType()),
        T.StructField("assessment", T.StringType()),
        T.StructField("score", T.StringType()),
        T.StructField("attempts", T.IntegerType()),
    ]),
    "attendance_marks": T.StructType([
        T.StructField("roll_no", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("day_label", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]),
    "monthly_attendance": T.StructType([
        T.StructField("roll_no", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("attendance_pct", T.DoubleType()),
    ]),
    "fee_bills": T.StructType([
        T.StructField("bill_no", T.LongType()),
        T.StructField("roll_no", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("total_fee", T.LongType()),
        T.StructField("paid_fee", T.LongType()),
        T.StructField("last_date", T.StringType()),
        T.StructField("payment_date", T.StringType()),
        T.StructField("remarks", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
    ]),
    "dropout_outcomes": T.StructType([
        T.StructField("roll_no", T.LongType()),
        T.StructField("academic_year", T.StringType()),
        T.StructField("dropped_out", T.IntegerType()),
        T.StructField("recorded_on", T.DateType()),
    ]),
    "saved_scores": T.StructType([
        T.StructField("roll_no", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("dropout_probability", T.DoubleType()),
        T.StructField("dropout_probability_percentage", T.DoubleType()),
        T.StructField("risk_level", T.StringType()),
        T.StructField("risk_score", T.DoubleType()),
        T.StructField("recommendations", T.StringType()),
        T.StructField("scored_at", T.TimestampType()),
    ]),
    "sent_alerts": T.StructType([
        T.StructField("alert_id", T.LongType()),
        T.StructField("roll_no", T.LongType()),
        T.StructField("risk_tier", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
    ]),
    "class_tests": T.StructType([
        T.StructField("roll_no", T.LongType()),
        T.StructField("subject", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("taken_on", T.DateType()),
    ]),
    "rule_configs": T.StructType([
        T.StructField("config_id", T.LongType()),
        T.StructField("config_name", T.StringType()),
        T.StructField("att_threshold", T.DoubleType()),
        T.StructField("score_threshold", T.DoubleType()),
        T.StructField("fee_overdue_days", T.IntegerType()),
        T.StructField("max_attempts", T.IntegerType()),
        T.StructField("w_att", T.DoubleType()),
        T.StructField("w_ass", T.DoubleType()),
        T.StructField("w_fee", T.DoubleType()),
        T.StructField("w_attempts", T.DoubleType()),
    ]),
}

# Columns without which a table cannot feed the scoring jobs.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "roster": ("roll_no", "name"),
    "attendance_marks": ("roll_no", "day_label", "status"),
    "fee_bills": ("roll_no", "total_fee", "paid_fee"),
    "exam_marks": ("roll_no", "subject"),
    "assessment_scores": ("roll_no", "score"),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table exactly as stored."""
    return spark.read.parquet(table_path(base_dir, name))


def conform(df: DataFrame, schema: T.StructType, required: tuple[str, ...] = ()) -> DataFrame:
    """Select the schema's columns from ``df`` by case-insensitive name and cast them.

    Columns the frame lacks become typed nulls unless they are ``required``,
    which raises.  NaN in floating columns becomes null, as nothing
    downstream distinguishes a missing value from a NaN.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        source = by_lower.get(field.name.lower())
        if source is None:
            if field.name in required:
                raise ValueError(f"input lacks required column {field.name!r}")
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        col = F.col(f"`{source}`")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            col = F.nanvl(col.cast(field.dataType), F.lit(None).cast(field.dataType))
        else:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One input table with its declared schema."""
    return conform(read_raw(spark, base_dir, name), SCHEMAS[name], REQUIRED_COLUMNS.get(name, ()))
