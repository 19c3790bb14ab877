"""Uploaded files become the tables that the import jobs read."""

import datetime as dt
import tempfile
from scholarisk.sources import files
from scholarisk.sources.validation import validate_uploads

# Made-up uploads; the second sheet has cells with line breaks, quotes and commas, and lines of any length.
FILES = {
    1: ("attendance", "Roll_no,Name,01-01-2025,02-01-2025\r\n1,A,P,\r\n2,B,A,P\n"),
    2: ("subject", '\ufeffRoll_no,Name,MST1,MST2,MST3,Best of 2,No. of Failed Attempts\n1,"A ""x"", y\nz",10,x, 90 ,50,1,NA\n\n007\n'),
    3: ("scores", "Roll_no,Score"),
    4: ("scores", ""),
    5: ("unknown to the register", "a\n1"),
}


def test_a_task_reads_many_small_uploads(spark, tmp_path):
    for sheet in range(300):
        (tmp_path / "in" / f"sheet_id={sheet}").mkdir(parents=True)
        (tmp_path / "in" / f"sheet_id={sheet}" / "a.csv").write_text(f"Roll_no\n{sheet}\n")
    register = spark.range(300).selectExpr("id sheet_id", "'roster' kind", "'' title", "'a.csv' file_name", "timestamp'2025-03-01' uploaded_at")
    files.take_in_csv(spark, str(tmp_path / "in"), register, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out" / "sheet_rows.parquet")).selectExpr("sum(int(cells[0]))", "count(*)").first() == (44850, 300)
    assert len(list((tmp_path / "out" / "lines").glob("part-*"))) <= spark.sparkContext.defaultParallelism + 1


def test_report_csv_round_trip(spark):
    tmp = tempfile.mkdtemp(prefix="report-")
    df = spark.createDataFrame([(1, "A", 0.5), (2, "B", None)], "roll_no long, name string, p double")
    files.write_csv_report(df, tmp + "/out")
    back = files.read_csv_report(spark, tmp + "/out", "roll_no long, name string, p double")
    assert sorted(back.collect()) == sorted(df.collect())


def test_validation_flags_missing_tables(spark):
    tmp = tempfile.mkdtemp(prefix="uploads-")
    spark.createDataFrame([(1, "A")], "Roll_No long, NAME string").write.parquet(
        f"{tmp}/roster.parquet")
    report = {r.table_name: r for r in validate_uploads(spark, tmp).collect()}
    assert report["roster"].table_ok and report["roster"].has_columns
    assert not report["attendance_marks"].table_ok
    assert not any(r.all_ok for r in report.values())
