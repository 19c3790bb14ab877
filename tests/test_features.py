"""The single-pass mark summary equals the separate statistics and failure profile."""

import math

from scholarisk.operators import cleaning, features

ROWS = [
    (1, "Maths", "MST1", 40.0), (1, "Maths", "MST2", 39.0), (1, "Maths", "MST3", None),
    (1, "Physics", "MST1", 90.0), (1, "Physics", "MST2", 10.0), (1, "Physics", "MST3", 59.5),
    (2, "Maths", "MST1", 55.0),                                   # a single mark
    (3, "History", "MST1", None), (3, "History", "MST2", None),   # no usable mark
    (4, "Maths", "MST1", 70.0), (4, "Maths", "MST1", 70.0),       # equal rows both count
]


def test_summary_matches_separate_aggregates(spark):
    marks = spark.createDataFrame(ROWS, "roll_no long, subject string, exam string, mark double")
    n_subjects = 3
    summary = {r.roll_no: r for r in features.student_mark_summary(marks, n_subjects).collect()}
    stats = {r.roll_no: r for r in features.mark_statistics(marks).collect()}
    profile = {r.roll_no: r for r in features.failure_profile(
        features.failed_attempts_by_subject(marks), n_subjects).collect()}
    assert set(summary) == set(stats) == set(profile) == {1, 2, 3, 4}
    for roll, row in summary.items():
        for col, expected in [*stats[roll].asDict().items(), *profile[roll].asDict().items()]:
            got = row[col]
            if expected is None or got is None:
                assert got is None and expected is None, (roll, col, got, expected)
            else:
                assert math.isclose(got, expected, rel_tol=1e-12, abs_tol=1e-12), (roll, col)
    assert summary[2].std_all_marks is None and summary[3].avg_all_marks is None
    assert summary[4].std_all_marks == 0.0 and summary[1].subjects_with_failures == 2


def test_day_labels_are_parsed_once(spark, capsys):
    marks = spark.createDataFrame([(1, "A", "02-03-2025", "P", None), (1, "A", "Day 2", "P", None)],
                                  "roll_no long, name string, day_label string, status string, recorded_at timestamp")
    cells = cleaning.clean_attendance(marks)
    cells.explain()
    assert capsys.readouterr().out.count("dd-MM-yyyy") == 1
    assert [(r["roll_no"], str(r["day"]), r["mark_rows"]) for r in cells.collect()] == [(1, "2025-03-02", 1)]
