"""Incremental jobs: uploads merged into stored tables one export at a time.

The table in the data folder is split into successive uploads (by a hash of
each whole row, so every row lands in exactly one upload), each upload is
merged, and one upload is merged a second time to show that a re-run
changes nothing.  The final stored table is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarisk.operators import merges
from scholarisk.session import scratch_path
from scholarisk.sources.tables import read_table

UPLOADS = 3


def split_uploads(df: DataFrame, parts: int = UPLOADS) -> list[DataFrame]:
    """Every row in exactly one of ``parts`` uploads, chosen by a hash of the row."""
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(parts))
    return [df.filter(bucket == i) for i in range(parts)]


def attendance_upsert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attendance uploads merged into the stored cell table, latest mark winning."""
    root = scratch_path(spark, "attendance-cells")
    table = merges.attendance_table(spark, root)
    uploads = split_uploads(read_table(spark, base_dir, "attendance_marks"))
    for i, upload in enumerate(uploads + uploads[:1]):
        merges.upsert_attendance(table, upload, f"attendance-upload-{i % len(uploads)}",
                                 quarantine_dir=f"{root}-quarantine")
    return table.read()


def fee_bills_upsert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fee exports merged into the stored bill table, latest export winning."""
    table = merges.bills_table(spark, scratch_path(spark, "fee-bills"))
    uploads = split_uploads(read_table(spark, base_dir, "fee_bills"))
    for i, upload in enumerate(uploads + uploads[:1]):
        merges.upsert_bills(table, upload, f"fee-export-{i}")
    return table.read()


def roster_upsert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roster exports merged into the stored student table, latest row winning."""
    table = merges.roster_table(spark, scratch_path(spark, "roster"))
    uploads = split_uploads(read_table(spark, base_dir, "roster"))
    for i, upload in enumerate(uploads + uploads[:1]):
        merges.upsert_roster(table, upload, f"roster-export-{i}")
    return table.read()
