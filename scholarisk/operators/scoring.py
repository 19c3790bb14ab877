"""Saved model scores: label normalisation, latest score, tiers, advice and rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarisk.config import HIGH_RISK_TARGET_PERCENT, NO_ACTION_ADVICE
from scholarisk.functions.labels import (model_risk_level, model_risk_score,
                                         normalize_risk_label, percent_2dp, tier_rank)
from scholarisk.operators.ordering import with_position

SAVED_COLUMNS = ("roll_no", "name", "dropout_probability", "dropout_probability_percentage",
                 "risk_level", "risk_score", "recommendations", "scored_at")


def load_saved_report(saved: DataFrame) -> DataFrame:
    """Saved risk rows with a normalised tier and a filled percentage.

    A missing percentage becomes ``100 * risk_score`` rounded half-even to two
    places.  A report without a ``risk_level`` column is rejected.
    """
    if "risk_level" not in [c.lower() for c in saved.columns]:
        raise ValueError("saved report has no risk_level column")
    tier = normalize_risk_label("risk_level")
    return saved.select(
        "roll_no", "name", "dropout_probability",
        F.coalesce(F.col("dropout_probability_percentage"),
                   F.bround(F.col("risk_score") * 100.0, 2))
        .alias("dropout_probability_percentage"),
        "risk_level", "risk_score", "recommendations", "scored_at",
        tier.alias("tier"), tier_rank(tier).alias("tier_rank"))


def latest_saved_scores(report: DataFrame) -> DataFrame:
    """Each student's most recent saved score (ties: higher probability)."""
    payload = ["scored_at", "dropout_probability", "name", "tier", "tier_rank"]
    return (report.groupBy("roll_no")
            .agg(F.max(F.struct(*payload)).alias("_row"),
                 F.count(F.lit(1)).alias("times_scored"))
            .select("roll_no", "_row.name", "_row.dropout_probability", "_row.tier",
                    "_row.tier_rank", "_row.scored_at", "times_scored"))


def risk_tiers(saved: DataFrame) -> DataFrame:
    """Re-tier saved probabilities with the model cut-offs 0.7 and 0.5."""
    p = F.col("dropout_probability")
    return saved.select("roll_no", "scored_at", "dropout_probability",
                        percent_2dp(p).alias("dropout_probability_percentage"),
                        model_risk_level(p).alias("risk_level"),
                        model_risk_score(p).alias("risk_score"))


def recommendations(p: Column, attendance: Column, fee_ratio: Column, failed: Column,
                    delay: Column) -> Column:
    """Advice for a probability and the (rounded) features, joined with '; '.

    Above 0.7 the strict rules apply, above 0.4 the monitoring rules; a null
    feature meets no condition.
    """
    high = [(attendance < 75, "Improve attendance immediately"),
            (fee_ratio < 0.8, "Clear pending fees"),
            (failed > 5, "Academic counseling required"),
            (delay > 30, "Payment discipline needed")]
    medium = [(attendance < 80, "Monitor attendance regularly"),
              (fee_ratio < 0.9, "Ensure fee payments are timely"),
              (failed > 2, "Focus on academic improvement")]

    def joined(rules):
        return F.concat_ws("; ", *[F.when(F.coalesce(cond, F.lit(False)), F.lit(text))
                                   for cond, text in rules])

    advice = F.when(p > 0.7, joined(high)).when(p > 0.4, joined(medium)).otherwise(F.lit(""))
    return F.when(advice == "", F.lit(NO_ACTION_ADVICE)).otherwise(advice)


REPORT_FEATURES = ("attendance_percentage", "fee_paid_ratio", "total_failed_attempts",
                   "avg_all_marks", "subjects_with_failures", "payment_delay_days",
                   "marks_below_40", "failure_rate", "low_attendance", "very_low_attendance")


def assemble_model_report(scored: DataFrame, names: DataFrame) -> DataFrame:
    """The model risk report from feature rows carrying ``dropout_probability``.

    Tier and tier number follow the model cut-offs, the ten report features
    are rounded half-even to three places, and the advice reads the rounded
    values.  ``names`` maps ``roll_no`` to ``name``.
    """
    p = F.col("dropout_probability")
    rounded = {c: (F.bround(F.col(c), 3).cast(scored.schema[c].dataType)
                   if c in scored.columns else F.lit(None))
               for c in REPORT_FEATURES}
    out = scored.join(names, "roll_no", "left").select(
        "roll_no", "name", "dropout_probability",
        percent_2dp(p).alias("dropout_probability_percentage"),
        model_risk_level(p).alias("risk_level"), model_risk_score(p).alias("risk_score"),
        *[rounded[c].alias(c) for c in REPORT_FEATURES])
    return out.withColumn("recommendations", recommendations(
        p, F.col("attendance_percentage"), F.col("fee_paid_ratio"),
        F.col("total_failed_attempts"), F.col("payment_delay_days")))


def assemble_risk_report(features: DataFrame, probabilities: DataFrame,
                         names: DataFrame) -> DataFrame:
    """The model risk report for feature rows of students with a given probability.

    ``probabilities`` holds ``roll_no`` and ``dropout_probability``, one row
    per student.
    """
    return assemble_model_report(features.join(probabilities, "roll_no"), names)


def rank_by_risk(latest: DataFrame) -> DataFrame:
    """1 for the highest probability, ties by ascending roll number, no gaps."""
    return with_position(
        latest.select("roll_no", "dropout_probability", "tier"),
        [F.desc("dropout_probability"), F.asc("roll_no")], "risk_rank")


def risk_distribution(latest: DataFrame) -> DataFrame:
    """Students and percent per tier; the null tier counts only in the total."""
    counts = latest.groupBy("tier").agg(F.count(F.lit(1)).alias("students"))
    # At most four groups (three tiers and null): the total is a tiny window.
    total = F.sum("students").over(Window.partitionBy(F.lit(0)))
    return (counts.withColumn("percent", 100.0 * F.col("students") / total)
            .filter(F.col("tier").isNotNull())
            .orderBy("tier"))


def risk_kpis(latest: DataFrame) -> DataFrame:
    """Headline figures: totals per tier, high-risk share and gap to target, mean probability."""
    agg = latest.agg(
        F.count(F.lit(1)).alias("total_students"),
        F.count_if(F.col("tier") == "High").alias("high_count"),
        F.count_if(F.col("tier") == "Medium").alias("medium_count"),
        F.count_if(F.col("tier") == "Low").alias("low_count"),
        F.avg("dropout_probability").alias("mean_probability"))
    high_pct = F.when(F.col("total_students") == 0, F.lit(0.0)).otherwise(
        100.0 * F.col("high_count") / F.col("total_students"))
    return agg.select("total_students", "high_count", "medium_count", "low_count",
                      high_pct.alias("high_risk_percent"),
                      (high_pct - HIGH_RISK_TARGET_PERCENT).alias("gap_to_target"),
                      "mean_probability")


def at_risk_students(latest: DataFrame, levels=("Medium", "High")) -> DataFrame:
    """Latest scores whose tier is in ``levels``; ``'all'`` keeps every row."""
    cols = ["roll_no", "name", "dropout_probability", "tier", "scored_at"]
    if levels == "all" or (not isinstance(levels, str) and "all" in levels):
        return latest.select(*cols)
    wanted = [levels] if isinstance(levels, str) else list(levels)
    return latest.filter(F.col("tier").isin(wanted)).select(*cols)


def alert_queue(latest: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` Medium or High students with the smallest roll numbers.

    Spark keeps the top ``n`` of each partition and merges them, so only
    ``n`` rows per task travel; numbering those ``n`` rows is a tiny window.
    """
    first = (latest.filter(F.col("tier").isin("Medium", "High"))
             .orderBy("roll_no").limit(n))
    return first.select(
        "roll_no", "name", "tier", "dropout_probability",
        F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("roll_no"))
        .cast("int").alias("queue_position"))


def risk_label_audit(saved: DataFrame) -> DataFrame:
    """Every distinct saved label, byte for byte, with its tier and row count."""
    counts = saved.groupBy("risk_level").agg(F.count(F.lit(1)).alias("label_rows"))
    tier = normalize_risk_label("risk_level")
    return counts.select("risk_level", tier.alias("tier"), tier_rank(tier).alias("tier_rank"),
                         "label_rows")


def saved_scores_on_roster(report: DataFrame, roster: DataFrame) -> DataFrame:
    """Saved rows whose student is on the roster (each row once)."""
    return report.join(roster.select("roll_no"), "roll_no", "left_semi")


def high_risk_rows(report: DataFrame) -> DataFrame:
    """Saved rows whose normalised tier is High, all columns kept."""
    return report.filter(F.col("tier") == "High").drop("tier_rank")


def saved_scores_valid(report: DataFrame) -> bool:
    """True when at least one saved row has a recognisable tier."""
    return not report.filter(F.col("tier").isNotNull()).limit(1).isEmpty()


def score_with_fallback(report: DataFrame | None, rule_report: DataFrame) -> DataFrame:
    """Saved model scores when valid, else rule scores; chosen once for the whole table."""
    if report is not None and saved_scores_valid(report):
        return latest_saved_scores(report).select(
            "roll_no", F.col("dropout_probability").alias("risk_score"),
            F.col("tier").alias("risk_tier"), F.lit("model").alias("score_source"))
    return rule_report.select("roll_no", "risk_score", "risk_tier",
                              F.lit("rules").alias("score_source"))


def risk_tier_agreement(latest: DataFrame, rule_report: DataFrame) -> DataFrame:
    """Students per (saved tier, rule tier) pair, with their share."""
    pairs = (latest.select("roll_no", F.col("tier").alias("saved_tier"))
             .join(rule_report.select("roll_no", F.col("risk_tier").alias("rule_tier")),
                   "roll_no"))
    counts = pairs.groupBy("saved_tier", "rule_tier").agg(F.count(F.lit(1)).alias("students"))
    # At most 4 x 3 groups: the total is a tiny window.
    total = F.sum("students").over(Window.partitionBy(F.lit(0)))
    return counts.withColumn("share", F.col("students") / total)


def risk_report_history(report: DataFrame) -> DataFrame:
    """Per student and scoring run, the tier and how it changed since the run before."""
    runs = report.groupBy("roll_no", "scored_at").agg(F.first("tier").alias("tier"))
    # One student's scoring runs: a handful of rows.
    before = Window.partitionBy("roll_no").orderBy("scored_at")
    step = tier_rank("tier") - tier_rank("previous_tier")
    return runs.withColumns({"previous_scored_at": F.lag("scored_at").over(before), "previous_tier": F.lag("tier").over(before)}).withColumn(
        "change", F.when(F.col("previous_scored_at").isNull(), "first").when(step.isNull(), "unknown")
        .when(step > 0, "raised").when(step < 0, "lowered").otherwise("same"))


def scoring_backtest(scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per scoring of ``scores(scoring, roll_no, score, tier)``, how well it tells leavers from stayers.

    The AUC comes from rank sums over cluster-wide positions; equal scores share
    their mean rank.
    """
    known = scores.join(outcomes.select("roll_no", F.col("dropped_out").alias("left")), "roll_no")
    placed = with_position(known, [F.asc("scoring"), F.asc("score"), F.asc("roll_no")], "_at")
    flagged = F.col("tier").isin("Medium", "High")
    ties = placed.groupBy("scoring", "score").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("left") == 1).alias("gone"), F.min("_at").alias("low"), F.max("_at").alias("high"),
        F.count_if(flagged).alias("flagged"), F.count_if(flagged & (F.col("left") == 1)).alias("caught"))
    per = ties.groupBy("scoring").agg(
        F.sum("n").alias("students"), F.sum("gone").alias("leavers"), F.sum(F.col("gone") * (F.col("low") + F.col("high")) / 2).alias("_ranks"),
        (F.min("low") - 1).alias("_start"), F.sum("flagged").alias("flagged"), F.sum("caught").alias("caught"))
    gone = F.col("leavers")
    wins = F.col("_ranks") - gone * F.col("_start") - gone * (gone + 1) / 2
    return per.select(
        "scoring", "students", "leavers", F.try_divide(wins, (gone * (F.col("students") - gone)).cast("double")).alias("auc"), "flagged", "caught",
        F.try_divide("caught", "flagged").alias("precision"), F.try_divide("caught", "leavers").alias("recall"),
        F.try_divide(2 * F.col("caught"), F.col("flagged") + gone).alias("f1"))
