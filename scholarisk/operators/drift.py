"""Which features differ between the students that trained a model and those it is to score."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from scholarisk.session import checkpoint_dir

CRITICAL = 1.63  # of the two-sample Kolmogorov-Smirnov test, at 1 % error


def feature_drift(rows: DataFrame, training: str = "training") -> DataFrame:
    """Per feature, the greatest difference between the value distributions of both groups of ``rows``.

    ``training`` names the boolean column that tells the groups apart; all others are
    features.  Numbers are compared by their cumulative shares, null below every
    number, and texts by the share of each value.  Equal values are counted before they
    are sorted, and the running totals are taken part by part, so no task sees a
    whole feature.
    """
    checkpoint_dir(rows.sparkSession)
    features = [f for f in rows.schema if f.name != training]
    texts = [f.name for f in features if isinstance(f.dataType, StringType)]
    entries = F.array(*[F.struct(F.lit(f.name).alias("feature"),
                                 (F.lit(None) if f.name in texts else F.round(F.col(f.name).cast("double"), 9) + 0.0).cast("double").alias("number"),
                                 (F.col(f.name) if f.name in texts else F.lit(None)).cast("string").alias("text")) for f in features])
    sides = [F.count_if(F.col(training)).alias("training_count"), F.count_if(~F.col(training)).alias("scoring_count")]
    counts = (rows.select(training, F.inline(entries)).groupBy("feature", "number", "text").agg(*sides)
              .repartitionByRange("feature", "number", "text").withColumn("_part", F.spark_partition_id()).checkpoint())
    value = [F.col("number").asc_nulls_first(), F.col("text").asc_nulls_first()]
    earlier = Window.partitionBy("feature").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    here = Window.partitionBy("feature", "_part").orderBy(*value).rowsBetween(Window.unboundedPreceding, 0)
    names = ("training_count", "scoring_count")
    parts = counts.groupBy("feature", "_part").agg(*[F.sum(c).alias(c) for c in names]).select(
        F.col("feature").alias("_of"), F.col("_part").alias("_at"), *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in names])
    totals = rows.agg(*sides).select(F.explode(F.array(*[F.lit(f.name) for f in features])).alias("feature"), *names)
    sizes = totals.select(F.col("feature").alias("_name"), *[F.col(c).alias(f"{c}_all") for c in names])

    running = counts.join(parts, (F.col("feature") == F.col("_of")) & (F.col("_part") == F.col("_at"))).select(
        "feature", *[F.when(F.col("feature").isin(texts), F.col(c)).otherwise(F.col(f"_{c}") + F.sum(c).over(here)).alias(c) for c in names])
    share = [F.try_divide(F.col(c).cast("double"), F.col(f"{c}_all")) for c in names]
    drift = running.join(F.broadcast(sizes), F.col("feature") == F.col("_name")).groupBy(F.col("feature").alias("_feature")).agg(
        F.max(F.abs(share[0] - share[1])).alias("drift"))
    limit = CRITICAL * F.sqrt(F.try_divide(F.lit(1.0), F.col("training_count")) + F.try_divide(F.lit(1.0), F.col("scoring_count")))
    return totals.join(drift, F.col("feature") == F.col("_feature"), "left").select(
        "feature", *names, "drift", (F.col("drift") > limit).alias("drifted"))
