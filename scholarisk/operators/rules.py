"""Rule path: per-student attendance, assessment and fee figures, factors and scores.

All figures are aggregates keyed by ``roll_no`` and are joined onto the
roster, which drives the master table.  Thresholds and weights come from a
:class:`~scholarisk.config.RuleConfig`; ``as_of`` fixes "today" for overdue
fees so that results do not depend on the clock.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarisk.config import DEFAULT_AS_OF, PASS_MARK, RuleConfig
from scholarisk.functions.labels import percent_2dp, rule_advice, rule_tier
from scholarisk.operators.ordering import with_position

# Rule configurations that are carried as literals in one pass over the students.
CONFIGS_PER_PASS = 1_000


def attendance_ratio(cells: DataFrame) -> DataFrame:
    """Per student: recorded days, present days and their ratio."""
    return (cells.groupBy("roll_no")
            .agg(F.count(F.lit(1)).alias("days"),
                 F.sum("present").cast("long").alias("present_days"))
            .withColumn("attendance_ratio", F.col("present_days") / F.col("days")))


def subject_scores(clean_scores: DataFrame) -> DataFrame:
    """Per student and subject: mean usable score, summed failed attempts, rows."""
    return (clean_scores.groupBy("roll_no", "subject")
            .agg(F.avg("score").alias("mean_score"),
                 F.sum("attempts").cast("long").alias("attempts"),
                 F.count(F.lit(1)).alias("score_rows")))


def count_subjects(subject_table: DataFrame) -> int:
    """Number of distinct subjects in a table (one small aggregate)."""
    return int(subject_table.agg(F.countDistinct("subject")).first()[0])


def assessment_summary(roster: DataFrame, subj_scores: DataFrame,
                       n_subjects: int | None = None) -> DataFrame:
    """Per roster student: mean of positive subject means, attempts, weak subjects.

    A subject the student has no score for counts as 0, so it is below the
    pass mark: ``marks_below_40`` is the number of known subjects minus the
    student's subjects with a mean of 40 or more.
    """
    if n_subjects is None:
        n_subjects = count_subjects(subj_scores)
    per_student = (subj_scores.groupBy("roll_no")
                   .agg(F.avg(F.when(F.col("mean_score") > 0, F.col("mean_score")))
                        .alias("avg_pos"),
                        F.sum("attempts").alias("attempts"),
                        F.count_if(F.col("mean_score") >= PASS_MARK).alias("passed")))
    students = roster.select("roll_no").distinct()
    return (students.join(per_student, "roll_no", "left")
            .select("roll_no",
                    F.coalesce(F.col("avg_pos"), F.lit(0.0)).alias("avg_all_marks"),
                    F.coalesce(F.col("attempts"), F.lit(0)).cast("long")
                    .alias("total_failed_attempts"),
                    (F.lit(n_subjects) - F.coalesce(F.col("passed"), F.lit(0))).cast("int")
                    .alias("marks_below_40")))


def fee_standing(as_of: Column) -> tuple[Column, Column]:
    """Paid ratio and overdue days from summed fees and latest dates."""
    paid_late = (F.col("payment_date").isNotNull() & F.col("last_date").isNotNull()
                 & (F.col("payment_date") > F.col("last_date")))
    unpaid = F.col("last_date").isNotNull() & (F.col("paid_fee") < F.col("total_fee"))
    delay = (F.when(paid_late, F.datediff("payment_date", "last_date"))
             .when(unpaid, F.greatest(F.lit(0), F.datediff(as_of, F.col("last_date"))))
             .otherwise(F.lit(0)))
    ratio = F.when(F.col("total_fee") > 0, F.col("paid_fee") / F.col("total_fee")).otherwise(F.lit(1.0))
    return ratio, delay.cast("int")


def fee_ledger(bills: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per student: summed fees, latest dates, paid ratio and overdue days.

    Overdue days are the lateness of a late payment, else the days since the
    due date while anything is unpaid, else 0; never negative.
    """
    ledger = (bills.groupBy("roll_no")
              .agg(F.sum("total_fee").alias("total_fee"), F.sum("paid_fee").alias("paid_fee"),
                   F.max("last_date").alias("last_date"),
                   F.max("payment_date").alias("payment_date")))
    ratio, delay = fee_standing(F.lit(as_of))
    return ledger.select(
        "roll_no", F.col("total_fee").cast("long").alias("total_fee"), F.col("paid_fee").cast("long").alias("paid_fee"),
        "last_date", "payment_date",
        ratio.alias("fee_paid_ratio"), delay.alias("payment_delay_days"))


def student_master(roster: DataFrame, att_ratio: DataFrame, summary: DataFrame,
                   ledger: DataFrame) -> DataFrame:
    """Every roster student with attendance, assessment and fee figures.

    A student absent from attendance counts as fully present (1.0), absent
    from fees as fully paid (1.0, 0 days overdue).
    """
    base = roster.select("roll_no", "name", "parent_email", "department", "batch", "section")
    return (base
            .join(att_ratio.select("roll_no", "attendance_ratio"), "roll_no", "left")
            .join(summary, "roll_no", "left")
            .join(ledger.select("roll_no", "fee_paid_ratio", "payment_delay_days"),
                  "roll_no", "left")
            .select("roll_no", "name", "parent_email", "department", "batch", "section",
                    F.coalesce("attendance_ratio", F.lit(1.0)).alias("attendance_ratio"),
                    F.coalesce("avg_all_marks", F.lit(0.0)).alias("avg_all_marks"),
                    F.coalesce("total_failed_attempts", F.lit(0)).cast("long")
                    .alias("total_failed_attempts"),
                    F.coalesce("marks_below_40", F.lit(0)).cast("int").alias("marks_below_40"),
                    F.coalesce("fee_paid_ratio", F.lit(1.0)).alias("fee_paid_ratio"),
                    F.coalesce("payment_delay_days", F.lit(0)).cast("int")
                    .alias("payment_delay_days")))


def _factor_exprs(a: Column, s: Column, d: Column, m: Column) -> dict[str, Column]:
    a_div = F.when(a == 0, F.lit(1.0)).otherwise(a)
    s_div = F.when(s == 0, F.lit(1.0)).otherwise(s)
    return {
        "att_factor": F.greatest(F.lit(0.0), (a - F.col("attendance_ratio")) / a_div),
        "ass_factor": F.greatest(F.lit(0.0), (s - F.col("avg_all_marks") / 100.0) / s_div),
        "fee_factor": F.greatest(1.0 - F.col("fee_paid_ratio"),
                                 F.least(F.col("payment_delay_days") / d, F.lit(1.0))),
        "attempts_factor": F.least(F.lit(1.0), F.col("total_failed_attempts") / m
                                   + 0.1 * F.col("marks_below_40")),
    }


def risk_factors(master: DataFrame, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """The four rule factors of every master student under one configuration."""
    exprs = _factor_exprs(F.lit(cfg.att_threshold), F.lit(cfg.score_threshold),
                          F.lit(cfg.fee_overdue_days), F.lit(cfg.max_attempts))
    return master.select("*", F.lit(cfg.config_id).cast("long").alias("config_id"),
                         *[e.alias(k) for k, e in exprs.items()])


def _weighted_score(w_att: Column, w_ass: Column, w_fee: Column, w_attempts: Column) -> Column:
    total = w_att + w_ass + w_fee + w_attempts
    weighted = (w_att * F.col("att_factor") + w_ass * F.col("ass_factor")
                + w_fee * F.col("fee_factor") + w_attempts * F.col("attempts_factor"))
    return F.when(total == 0, F.lit(0.0)).otherwise(weighted / total)


def rule_risk(master: DataFrame, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """Factors, weighted risk score, percentage, tier and advice per master student."""
    scored = risk_factors(master, cfg).withColumn(
        "risk_score", _weighted_score(F.lit(cfg.w_att), F.lit(cfg.w_ass), F.lit(cfg.w_fee),
                                      F.lit(cfg.w_attempts)))
    return (scored.withColumn("risk_percentage", percent_2dp("risk_score"))
            .withColumn("risk_tier", rule_tier("risk_score"))
            .withColumn("recommendation", rule_advice("risk_tier")))


def rank_by_rule_risk(scored: DataFrame) -> DataFrame:
    """Add ``risk_rank``: 1 for the highest risk score, ties by ascending roll number.

    Scores are compared at 12 decimal places, so students whose scores are
    equal but for floating-point noise count as tied.
    """
    keyed = scored.withColumn("_rank_key", F.bround("risk_score", 12))
    return (with_position(keyed, [F.desc("_rank_key"), F.asc("roll_no")], "risk_rank")
            .drop("_rank_key")
            .withColumn("risk_rank", F.col("risk_rank").cast("int")))


RULE_REPORT_COLUMNS = (
    "roll_no", "name", "attendance_ratio", "avg_all_marks", "total_failed_attempts",
    "marks_below_40", "fee_paid_ratio", "payment_delay_days", "att_factor", "ass_factor",
    "fee_factor", "attempts_factor", "risk_score", "risk_percentage", "risk_tier",
    "recommendation", "risk_rank")


def rule_risk_report(master: DataFrame, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """Every master student ranked by rule-based risk, with factors, tier and advice."""
    return rank_by_rule_risk(rule_risk(master, cfg)).select(*RULE_REPORT_COLUMNS)


def config_blocks(rule_configs: DataFrame) -> Iterator[list[RuleConfig]]:
    """Stored configurations with a usable overdue-days divisor (d > 0), about a thousand at a time."""
    usable = rule_configs.filter(F.col("fee_overdue_days") > 0)
    blocks = -(-usable.count() // CONFIGS_PER_PASS)
    for block in range(blocks):
        yield [RuleConfig(**row.asDict()) for row in
               usable.where(F.pmod(F.xxhash64("config_id"), F.lit(blocks)) == block).collect()]


def rule_risk_scores(master: DataFrame, configs: list[RuleConfig]) -> DataFrame:
    """Every master student scored under every configuration.

    The configurations are attached to each student row as a literal array
    and exploded, so the master table is read once and never joined
    against the settings.
    """
    settings = F.array(*[
        F.struct(F.lit(c.config_id).cast("long").alias("config_id"),
                 F.lit(float(c.att_threshold)).alias("a"),
                 F.lit(float(c.score_threshold)).alias("s"),
                 F.lit(int(c.fee_overdue_days)).alias("d"),
                 F.lit(int(c.max_attempts)).alias("m"),
                 F.lit(float(c.w_att)).alias("w_att"), F.lit(float(c.w_ass)).alias("w_ass"),
                 F.lit(float(c.w_fee)).alias("w_fee"),
                 F.lit(float(c.w_attempts)).alias("w_attempts"))
        for c in configs])
    if not configs:
        return master.sparkSession.createDataFrame(
            [], "config_id long, roll_no long, risk_score double, risk_percentage double, "
                "risk_tier string, recommendation string")
    cfg = F.col("_cfg")
    exprs = _factor_exprs(cfg["a"], cfg["s"], cfg["d"], cfg["m"])
    with_factors = (master.select("*", F.explode(settings).alias("_cfg"))
                    .select("*", *[e.alias(k) for k, e in exprs.items()]))
    scored = with_factors.withColumn(
        "risk_score", _weighted_score(cfg["w_att"], cfg["w_ass"], cfg["w_fee"],
                                      cfg["w_attempts"]))
    return scored.select(
        cfg["config_id"].alias("config_id"), "roll_no", "risk_score",
        percent_2dp("risk_score").alias("risk_percentage"),
        rule_tier("risk_score").alias("risk_tier"),
        rule_advice(rule_tier("risk_score")).alias("recommendation"))


def rule_config_sweep(scores: DataFrame, rule_configs: DataFrame) -> DataFrame:
    """Per configuration: students per tier, mean risk and high-risk share."""
    per_config = (scores.groupBy("config_id")
                  .agg(F.count(F.lit(1)).alias("students"),
                       F.count_if(F.col("risk_tier") == "Low").alias("low_count"),
                       F.count_if(F.col("risk_tier") == "Medium").alias("medium_count"),
                       F.count_if(F.col("risk_tier") == "High").alias("high_count"),
                       F.avg("risk_score").alias("mean_risk")))
    names = rule_configs.select("config_id", "config_name")
    return (per_config.join(names, "config_id", "left")
            .select("config_id", "config_name", "students", "low_count", "medium_count",
                    "high_count", "mean_risk",
                    (F.col("high_count") / F.col("students")).alias("high_share")))


FACTORS = {"attendance": ("att_factor", "w_att"), "assessment": ("ass_factor", "w_ass"), "fee": ("fee_factor", "w_fee"),
           "attempts": ("attempts_factor", "w_attempts")}


def intervention_targets(scored: DataFrame, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """Per Medium or High student, the factor that adds most to the risk, and the risk without it."""
    total = sum(getattr(cfg, weight) for _, weight in FACTORS.values())
    shares = F.array(*[F.struct(F.bround(F.col(factor) * getattr(cfg, weight) / total, 12).alias("rounded"), F.lit(-i).alias("order"),
                                F.lit(name).alias("factor"), (F.col(factor) * getattr(cfg, weight) / total).alias("share"))
                       for i, (name, (factor, weight)) in enumerate(FACTORS.items())])
    main = F.array_max(shares)
    left = F.col("risk_score") - F.col("_main.share")
    return scored.where(F.col("risk_tier").isin("Medium", "High")).withColumn("_main", main).select(
        "roll_no", "name", "risk_score", "risk_tier", F.col("_main.factor").alias("main_factor"), F.col("_main.share").alias("contribution"),
        left.alias("risk_if_fixed"), rule_tier(left).alias("tier_if_fixed"))
