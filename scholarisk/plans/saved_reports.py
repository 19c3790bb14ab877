"""Jobs over a saved model risk report: tiers, rankings, KPIs, queues and exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from scholarisk.config import DEFAULT_AS_OF
from scholarisk.models.evaluation import roc_auc_summary
from scholarisk.operators import scoring
from scholarisk.plans import inputs
from scholarisk.plans.model_features import model_feature_table_job
from scholarisk.plans.rule_path import rule_risk_report_job, rule_risk_scores_job, scored_students
from scholarisk.session import scratch_path
from scholarisk.sources.files import write_csv_report
from scholarisk.sources.tables import SCHEMAS, conform, read_raw, read_table


def saved_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The saved report with normalised tiers; rejects a report without risk labels."""
    raw = read_raw(spark, base_dir, "saved_scores")
    if "risk_level" not in [c.lower() for c in raw.columns]:
        raise ValueError("saved report has no risk_level column")
    return scoring.load_saved_report(read_table(spark, base_dir, "saved_scores"))


def load_saved_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved risk rows with normalised tiers and filled percentages."""
    return saved_report(spark, base_dir)


def latest_saved_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each student's most recent saved score."""
    return scoring.latest_saved_scores(saved_report(spark, base_dir))


def risk_tiers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved probabilities re-tiered with the model cut-offs."""
    return scoring.risk_tiers(read_table(spark, base_dir, "saved_scores"))


def rank_by_risk_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students ranked by latest saved probability, highest first."""
    return scoring.rank_by_risk(latest_saved_scores_job(spark, base_dir))


def risk_distribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students and percent per tier of the latest saved scores."""
    return scoring.risk_distribution(latest_saved_scores_job(spark, base_dir))


def risk_kpis_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline figures of the latest saved scores."""
    return scoring.risk_kpis(latest_saved_scores_job(spark, base_dir))


def at_risk_students_job(spark: SparkSession, base_dir: str,
                         levels=("Medium", "High")) -> DataFrame:
    """Latest saved scores in the requested tiers."""
    return scoring.at_risk_students(latest_saved_scores_job(spark, base_dir), levels)


def alert_queue_job(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The next ``n`` Medium or High students to alert, in roll-number order."""
    return scoring.alert_queue(latest_saved_scores_job(spark, base_dir), n)


def risk_label_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct saved labels with the tier each normalises to."""
    return scoring.risk_label_audit(read_table(spark, base_dir, "saved_scores"))


def saved_scores_on_roster_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved rows of students on the current roster."""
    return scoring.saved_scores_on_roster(saved_report(spark, base_dir),
                                          read_table(spark, base_dir, "roster"))


def high_risk_export_job(spark: SparkSession, base_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """High-tier saved rows, written as a headed CSV folder and returned."""
    rows = scoring.high_risk_rows(saved_report(spark, base_dir))
    target = output_dir or scratch_path(spark, "high-risk-export")
    write_csv_report(rows, target)
    return rows


def saved_score_auc_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC-AUC of the latest saved probabilities against real outcomes."""
    pairs = (latest_saved_scores_job(spark, base_dir).select("roll_no", "dropout_probability")
             .join(read_table(spark, base_dir, "dropout_outcomes")
                   .select("roll_no", F.col("dropped_out").alias("label")), "roll_no"))
    return roc_auc_summary(pairs, "dropout_probability", "label")


def _saved_report_if_any(spark: SparkSession, base_dir: str) -> DataFrame | None:
    try:
        raw = read_raw(spark, base_dir, "saved_scores")
    except AnalysisException:
        return None
    if "risk_level" not in [c.lower() for c in raw.columns]:
        return None
    return scoring.load_saved_report(conform(raw, SCHEMAS["saved_scores"]))


def score_with_fallback_job(spark: SparkSession, base_dir: str,
                            as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Saved model scores when valid, else rule scores, with the source used."""
    report = _saved_report_if_any(spark, base_dir)
    if report is not None and scoring.saved_scores_valid(report):
        return scoring.score_with_fallback(report, None)
    return scoring.score_with_fallback(None, rule_risk_report_job(spark, base_dir, as_of=as_of))


def risk_tier_agreement_job(spark: SparkSession, base_dir: str,
                            as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Saved model tier against fresh rule tier, students per pair."""
    return scoring.risk_tier_agreement(latest_saved_scores_job(spark, base_dir),
                                       scored_students(spark, base_dir, as_of=as_of))


def assemble_risk_report_job(spark: SparkSession, base_dir: str,
                             as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The model risk report built from the latest saved probabilities."""
    latest = latest_saved_scores_job(spark, base_dir).select("roll_no", "dropout_probability")
    names = inputs.roster(spark, base_dir).select("roll_no", "name")
    return scoring.assemble_risk_report(model_feature_table_job(spark, base_dir, as_of),
                                        latest, names)


def risk_report_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each student's saved tier changed between scoring runs."""
    return scoring.risk_report_history(saved_report(spark, base_dir))


def scoring_backtest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved model scores and every rule configuration held against real dropouts."""
    saved = latest_saved_scores_job(spark, base_dir).select(
        F.lit("model").alias("scoring"), "roll_no", F.col("dropout_probability").alias("score"), "tier")
    ruled = rule_risk_scores_job(spark, base_dir).select(
        F.col("config_id").cast("string").alias("scoring"), "roll_no", F.bround("risk_score", 12).alias("score"), F.col("risk_tier").alias("tier"))
    return scoring.scoring_backtest(saved.unionByName(ruled), read_table(spark, base_dir, "dropout_outcomes"))
