"""Rows with a number of their own, for tables in which ids are missing or repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarisk.session import scratch_path


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row in ``_row``, stored in the shared folder so that it never changes."""
    path = scratch_path(docs.sparkSession, "numbered")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)
