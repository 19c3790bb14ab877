"""Sheet files: CSV uploads in, risk reports out.

Uploaded files are taken in as they are: one row per sheet with its headers, one row per
line with its cells.  What the columns mean is settled when the sheets are imported.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINES_PER_BATCH = 10_000
# Uploads are many and small: a task lists and reads hundreds of them.
SMALL_FILES = {"spark.sql.files.openCostInBytes": str(256 << 10), "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200"}


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the lines of each file from 0, the headers; an empty cell is null."""
    csv.field_size_limit(2**31 - 1)
    for batch in batches:
        for sheet, content in zip(batch.column("sheet_id"), batch.column("content")):
            text = io.TextIOWrapper(io.BytesIO(memoryview(content.as_buffer())), encoding="utf-8-sig", newline="")
            lines: list[list[str | None]] = []
            done = 0
            for line in csv.reader(text):
                lines.append([cell or None for cell in line] or [None])
                if len(lines) == LINES_PER_BATCH:
                    yield _batch(sheet.as_py(), done, lines)
                    done, lines = done + len(lines), []
            yield _batch(sheet.as_py(), done, lines)


def _batch(sheet: int, first: int, lines: list[list[str | None]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([sheet] * len(lines), pa.int64()), pa.array(range(first, first + len(lines)), pa.int32()), pa.array(lines, pa.list_(pa.string()))],
        ["sheet_id", "line_no", "cells"])


def take_in_csv(spark: SparkSession, uploads_dir: str, register: DataFrame, target_dir: str) -> None:
    """Write uploaded CSV files as the tables ``sheets`` and ``sheet_rows`` in ``target_dir``.

    Every upload lies in a folder ``sheet_id=<id>`` of its own, so uploads of the same file
    name never meet; ``register(sheet_id, kind, title, file_name, uploaded_at)`` says what
    each one is.  Files are UTF-8 with commas and double quotes; cells may hold both and line
    breaks too, and lines may be of any length.  Texts stay as they are, except that an empty
    cell is null.  A file is read by one task, line by line, and may hold up to 2 GB.  Files
    that are not in the register, and empty ones, are left out.
    """
    session = spark.newSession()
    for key, value in SMALL_FILES.items():
        session.conf.set(key, value)
    lines = (session.read.format("binaryFile").load(uploads_dir).select(F.col("sheet_id").cast("long"), "content")
             .mapInArrow(_parsed, "sheet_id long, line_no int, cells array<string>"))
    lines.write.parquet(f"{target_dir}/lines")
    lines = spark.read.parquet(f"{target_dir}/lines")
    heads = lines.where("line_no = 0").select(F.col("sheet_id").alias("_sheet"), F.col("cells").alias("headers"))
    register.join(heads, F.col("sheet_id") == F.col("_sheet")).select(
        "sheet_id", "kind", "title", "file_name", "uploaded_at", "headers").write.parquet(f"{target_dir}/sheets.parquet")
    known = register.select(F.col("sheet_id").alias("_sheet"))
    lines.where("line_no > 0").join(known, F.col("sheet_id") == F.col("_sheet"), "left_semi").write.parquet(f"{target_dir}/sheet_rows.parquet")


def sheet_contents(sheets: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Every line of every sheet with what is known of the sheet; line 0 holds the headers."""
    known = ["sheet_id", "kind", "title", "file_name", "uploaded_at"]
    sheets = sheets.withColumn("uploaded_at", F.col("uploaded_at").cast("timestamp"))
    heads = sheets.select(*known, F.lit(0).alias("line_no"), F.col("headers").alias("cells"))
    lines = sheets.select(*known).join(sheet_rows.select(F.col("sheet_id").alias("_sheet"), "line_no", "cells"), F.col("sheet_id") == F.col("_sheet"))
    return heads.unionByName(lines.drop("_sheet")).select("sheet_id", "line_no", *known[1:], "cells")


def snake_case(name: str) -> str:
    """Header text as a column name: lower case, runs of other characters as '_'."""
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def write_csv_report(df: DataFrame, path: str) -> None:
    """Write a report as a headed CSV folder (one file per task)."""
    df.write.mode("errorifexists").option("header", True).csv(path)


def read_csv_report(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a report written by :func:`write_csv_report`."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    df = reader.csv(path)
    return df.select(*[F.col(f"`{c}`").alias(snake_case(c)) for c in df.columns])
