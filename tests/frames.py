"""Helpers that compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ("roster", "exam_marks", "assessment_scores", "attendance_marks", "monthly_attendance",
          "fee_bills", "dropout_outcomes", "saved_scores", "rule_configs", "sent_alerts", "class_tests")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is None else "", v if not isinstance(
        v, float) else round(v, 6)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def compare(spark_df, data_dir: str, sql: str, max_report: int = 5) -> list[str]:
    """Differences between the Spark rows and the SQL rows (as multisets, by column name)."""
    cols, expected = duckdb_rows(data_dir, sql)
    problems = []
    missing = [c for c in cols if c not in spark_df.columns]
    if missing:
        return [f"columns missing from the Spark result: {missing}"]
    actual = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    if len(actual) != len(expected):
        problems.append(f"row count {len(actual)} != {len(expected)}")
    a_sorted, e_sorted = sorted(actual, key=_key), sorted(expected, key=_key)
    for a, e in zip(a_sorted, e_sorted):
        bad = [(c, x, y) for c, x, y in zip(cols, a, e) if not _close(x, y)]
        if bad:
            problems.append(f"row differs: {bad[:4]}")
            if len(problems) >= max_report:
                break
    return problems
