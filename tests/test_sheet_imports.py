"""Uploaded sheets as table rows, on small made-up sheets."""

import datetime as dt

import pytest

from scholarisk.operators import rules, scoring

T1, T2 = dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 2)
# Made-up uploads: id, kind, title, file name, time, headers, lines of cells.
UPLOADS = [
    (1, "attendance", "c1", "a.csv", T1, ["Name", " roll_no ", "02-03-2025", None, "3/3/2025"], [["Ann", "7", "P", "x"], [None, " 8.0", " ", "x", "A"]]),
    (2, "attendance", "c2", "b.csv", T1, ["Roll_no", "Name", "Day 1", "Day 2"], [["7", "Ann", "1", "0"], ["total", "", "1", "0"]]),
    (3, "subject", "Maths", "c.csv", T1, ["ROLL_NO", "mst2", "MST1", "Best of 2", "No. of Attempts"], [["7", "AB", "67.0", "70.5", "2"], ["8", "50.5", "", None, "x"]]),
    (4, "fees", "c1", "d.csv", T1, ["Roll_no", "My total fee", "Total Fee", "Last Date"], [["7", "1", "100.5", " 05/03/2025 "], ["8", "2", "nil", "soon"]]),
    (5, "scores", "Physics", "e.csv", T1, ["Roll_no", " Final Marks "], [["7", " 72"], ["8", None]]),
    (6, "roster", "c1", "f.csv", T1, ["Roll_no", "Name", "Email(Parent)", "Section"], [["9", "Bob", " p@host.example", "A"]]),
    (7, "monthly", "2025-03", "g.csv", T1, ["Roll_no", "monthly attendance %"], [["7", "100.5"], ["8", "-"]]),
    (8, "monthly", "2025-03", "g.csv", T2, ["Roll_no", "Monthly Attendance %"], [["7", "88"], ["7", "88"]]),
    (9, "scores", "Physics", "h.csv", T1, ["Student ID", "Score"], [["7", "1"]]),
    (10, "menu", "lunch", "i.csv", T1, ["Roll_no"], [["7"]]),
    (11, "subject", "Maths", "j.csv", T1, ["Roll_no"], []),
]


@pytest.fixture(scope="module")
def uploads(spark):
    heads = spark.createDataFrame([u[:6] for u in UPLOADS], "sheet_id long, kind string, title string, file_name string, uploaded_at timestamp, headers array<string>")
    rows = [(u[0], n + 1, cells) for u in UPLOADS for n, cells in enumerate(u[6])]
    return heads, spark.createDataFrame(rows + rows[:3], "sheet_id long, line_no int, cells array<string>")


def found(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_intervention_names_the_largest_share(spark):
    master = spark.createDataFrame([(1, "A", 0.0, 10.0, 9, 5, 1.0, 0), (2, "B", 1.0, 90.0, 0, 0, 1.0, 0)],
                                   "roll_no long, name string, attendance_ratio double, avg_all_marks double, total_failed_attempts long, "
                                   "marks_below_40 int, fee_paid_ratio double, payment_delay_days int")
    row, = rules.intervention_targets(rules.rule_risk(master)).collect()
    # Shares: attendance 0.3, assessment 0.4 * 0.75, fees 0, attempts 0.1: a tie that goes to attendance.
    assert (row["roll_no"], row["main_factor"], row["risk_tier"], row["tier_if_fixed"]) == (1, "attendance", "High", "Medium")
    assert row["contribution"] == pytest.approx(0.3) and row["risk_if_fixed"] == pytest.approx(0.4)


def test_history_compares_with_the_run_before(spark):
    rows = [(1, T1, "Low"), (1, T2, "High"), (1, T2, "High"), (2, T1, None), (2, T2, "Low"), (3, T1, "High"), (3, T2, "Medium")]
    got = scoring.risk_report_history(spark.createDataFrame(rows, "roll_no long, scored_at timestamp, tier string"))
    assert found(got, "roll_no", "change") == [(1, "first"), (1, "raised"), (2, "first"), (2, "unknown"), (3, "first"), (3, "lowered")]


def test_backtest_counts_and_ranks(spark):
    scores = [("a", 1, 0.9, "High"), ("a", 2, 0.5, "Medium"), ("a", 3, 0.5, "Low"), ("a", 4, 0.1, None), ("a", 5, 0.7, "High"), ("b", 1, 0.2, "Low")]
    known = [(1, 1), (2, 0), (3, 1), (4, 0)]
    got = {r["scoring"]: tuple(r)[1:] for r in scoring.scoring_backtest(
        spark.createDataFrame(scores, "scoring string, roll_no long, score double, tier string"),
        spark.createDataFrame(known, "roll_no long, dropped_out int")).collect()}
    assert got == {"a": (4, 2, 0.875, 2, 1, 0.5, 0.5, 0.5), "b": (1, 1, None, 0, 0, None, 0.0, 0.0)}
