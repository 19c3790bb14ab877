"""Rule-path jobs: from uploaded sheets to a ranked, explained risk report.

Each job takes a SparkSession and the folder holding the input tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarisk.config import DEFAULT_AS_OF, RuleConfig
from scholarisk.operators import cleaning, rules
from scholarisk.plans import inputs
from scholarisk.sources.tables import read_table
from scholarisk.sources.validation import require_valid_uploads, validate_uploads


def validate_uploads_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Required columns and row counts of every upload table."""
    return validate_uploads(spark, base_dir)


def attendance_ratio_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per student, the fraction of recorded school days present."""
    return rules.attendance_ratio(inputs.attendance_cells(spark, base_dir))


def subject_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per student and subject, mean generic score and summed failed attempts."""
    return rules.subject_scores(inputs.assessment_scores(spark, base_dir))


def assessment_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per roster student, mean of positive subject means, attempts and weak subjects."""
    raw = read_table(spark, base_dir, "assessment_scores")
    return rules.assessment_summary(
        inputs.roster(spark, base_dir),
        rules.subject_scores(cleaning.clean_assessment_scores(raw)),
        cleaning.count_score_subjects(raw))


def fee_ledger_job(spark: SparkSession, base_dir: str,
                   as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per student fee totals, paid ratio and overdue days."""
    return rules.fee_ledger(inputs.fee_bills(spark, base_dir), as_of)


def student_master_job(spark: SparkSession, base_dir: str,
                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every roster student with attendance, assessment and fee figures."""
    return inputs.student_master(spark, base_dir, as_of)


def _config(spark: SparkSession, base_dir: str, config_id: int) -> RuleConfig:
    table = read_table(spark, base_dir, "rule_configs").filter(F.col("config_id") == config_id)
    rows = table.collect()
    if not rows:
        raise ValueError(f"no rule configuration {config_id}")
    return RuleConfig(**rows[0].asDict())


def risk_factors_job(spark: SparkSession, base_dir: str, config_id: int = 1,
                     as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The four rule factors of every master student under one stored configuration."""
    cfg = _config(spark, base_dir, config_id)
    return rules.risk_factors(inputs.student_master(spark, base_dir, as_of), cfg).select(
        "roll_no", "config_id", "att_factor", "ass_factor", "fee_factor", "attempts_factor")


def scored_students(spark: SparkSession, base_dir: str, cfg: RuleConfig = RuleConfig(),
                    as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every roster student's rule risk, not ranked.  Refuses to run when the uploads fail validation."""
    require_valid_uploads(spark, base_dir)
    return rules.rule_risk(inputs.student_master(spark, base_dir, as_of), cfg)


def intervention_targets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """What to put right first for each student at risk."""
    return rules.intervention_targets(scored_students(spark, base_dir))


def rule_risk_report_job(spark: SparkSession, base_dir: str, cfg: RuleConfig = RuleConfig(),
                         as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every roster student ranked by rule-based risk with factors, tier and advice."""
    return rules.rank_by_rule_risk(scored_students(spark, base_dir, cfg, as_of)).select(*rules.RULE_REPORT_COLUMNS)


def rule_risk_scores_job(spark: SparkSession, base_dir: str,
                         as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every master student scored under every stored rule configuration."""
    require_valid_uploads(spark, base_dir)
    master = inputs.student_master(spark, base_dir, as_of)
    blocks = [rules.rule_risk_scores(master, configs)
              for configs in rules.config_blocks(read_table(spark, base_dir, "rule_configs"))]
    return reduce(DataFrame.unionByName, blocks) if blocks else rules.rule_risk_scores(master, [])


def rule_config_sweep_job(spark: SparkSession, base_dir: str,
                          as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Tier counts and mean risk per stored rule configuration."""
    return rules.rule_config_sweep(rule_risk_scores_job(spark, base_dir, as_of),
                                   read_table(spark, base_dir, "rule_configs"))
