"""The rule report ignores input row order, partitioning and exact repeated rows."""

import os
import tempfile

from pyspark.sql import functions as F

from scholarisk.plans.rule_path import rule_risk_report_job

TABLES = ("roster", "attendance_marks", "assessment_scores", "fee_bills", "exam_marks")


def shuffled_copy(spark, source, target):
    for name in TABLES:
        df = spark.read.parquet(f"{source}/{name}.parquet")
        repeated = df.unionByName(df.sample(fraction=0.2, seed=5))
        (repeated.orderBy(F.rand(11)).repartition(5)
         .write.parquet(f"{target}/{name}.parquet"))


def test_rule_report_ignores_order_partitioning_and_repeats(spark, data_root):
    source = os.path.join(data_root, "odd")
    target = tempfile.mkdtemp(prefix="shuffled-") + "/tables"
    shuffled_copy(spark, source, target)
    cols = ["roll_no", "risk_score", "risk_tier", "risk_rank", "attendance_ratio",
            "fee_paid_ratio", "payment_delay_days"]
    a = sorted(tuple(r) for r in rule_risk_report_job(spark, source).select(*cols).collect())
    b = sorted(tuple(r) for r in rule_risk_report_job(spark, target).select(*cols).collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[0] == y[0] and x[2:] == y[2:] and abs(x[1] - y[1]) < 1e-12
    scores = [r[1] for r in a]
    assert min(scores) >= 0.0 and max(scores) <= 1.0
