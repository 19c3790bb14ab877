"""Properties of the rule score over generated students and settings."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from scholarisk.config import RuleConfig
from scholarisk.operators import rules

MASTER = ("roll_no long, name string, parent_email string, department string, batch string, "
          "section string, attendance_ratio double, avg_all_marks double, "
          "total_failed_attempts long, marks_below_40 int, fee_paid_ratio double, "
          "payment_delay_days int")

student = st.tuples(st.floats(0, 1), st.floats(0, 100), st.integers(0, 40), st.integers(0, 7),
                    st.floats(0, 1.5), st.integers(0, 400))
config = st.builds(RuleConfig, att_threshold=st.floats(0, 1), score_threshold=st.floats(0, 1),
                   fee_overdue_days=st.integers(1, 90), max_attempts=st.integers(1, 10),
                   w_att=st.floats(0, 1), w_ass=st.floats(0, 1), w_fee=st.floats(0, 1),
                   w_attempts=st.floats(0, 1))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(students=st.lists(student, min_size=1, max_size=40), cfg=config)
def test_scores_stay_in_unit_interval(spark, students, cfg):
    master = spark.createDataFrame(
        [(i, f"S{i}", None, None, None, None, *s) for i, s in enumerate(students)], MASTER)
    for row in rules.rule_risk(master, cfg).collect():
        assert -1e-12 <= row.risk_score <= 1.0 + 1e-12
        assert row.att_factor >= 0.0 and row.ass_factor >= 0.0
        assert row.risk_tier in ("Low", "Medium", "High")
