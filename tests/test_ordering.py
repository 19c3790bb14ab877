"""Cluster-wide positions and exact quantiles against brute force on skewed data."""

import numpy as np
from scholarisk.operators.reports import exact_quantiles


def skewed(spark, n=2000):
    # A third of the rows share one score, as a hot value would.
    rows = [(i, 0.0 if i % 3 == 0 else float((i * 7919) % 101) / 100.0, "g" + str(i % 2))
            for i in range(n)]
    return spark.createDataFrame(rows, "roll_no long, score double, grp string").repartition(7)


def test_exact_quantiles_match_numpy(spark):
    df = skewed(spark, 999)
    got = {(r.grp, r.q): r.v for r in
           exact_quantiles(df, "grp", "score", "roll_no", (0.1, 0.25, 0.5, 0.75, 0.9)).collect()}
    pdf = df.toPandas()
    for grp, part in pdf.groupby("grp"):
        for q in (0.1, 0.25, 0.5, 0.75, 0.9):
            assert abs(got[(grp, q)] - np.quantile(part.score.to_numpy(), q)) < 1e-12


def test_single_row_group(spark):
    df = spark.createDataFrame([(1, 5.0, "a")], "roll_no long, score double, grp string")
    got = exact_quantiles(df, "grp", "score", "roll_no").collect()
    assert sorted(r.v for r in got) == [5.0, 5.0, 5.0]
