"""Fixed settings of the risk jobs: subject names, thresholds and advice texts."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# The seven subjects of the exam sheets, in the order the sheets are loaded.
SUBJECTS = ("Physics", "Biology", "Maths", "English", "Chemistry", "Geography", "History")

# Exam columns of a subject sheet.
EXAMS = ("MST1", "MST2", "MST3")

# A mark strictly below this fails an exam.
PASS_MARK = 40.0

# Reference date for ages and overdue fees when none is given.
DEFAULT_AS_OF = dt.date(2025, 4, 1)

# Model path: probability cut-offs for the High and Medium tiers.
MODEL_HIGH_CUTOFF = 0.7
MODEL_MEDIUM_CUTOFF = 0.5

# Rule path: risk-score cut-offs for the Medium and High tiers.
RULE_MEDIUM_CUTOFF = 0.4
RULE_HIGH_CUTOFF = 0.7

# Fixed advice per rule tier.
RULE_ADVICE = {
    "Low": "Low Risk. Continue monitoring.",
    "Medium": "Medium Risk. Mentor check-in needed for specific factor.",
    "High": "High Risk! Immediate intervention and counseling required.",
}

# Share of high-risk students the KPI view compares against, in percent.
HIGH_RISK_TARGET_PERCENT = 20.0

# Model-path advice text when no recommendation rule matches.
NO_ACTION_ADVICE = "No immediate action required"


@dataclass(frozen=True)
class RuleConfig:
    """Thresholds and weights of the rule-based risk score.

    The defaults are the standard settings: attendance below 75 percent,
    average score below 40 percent, fees overdue by 30 days and 5 failed
    attempts saturate their factors; weights 0.3, 0.4, 0.2 and 0.1.
    """

    config_id: int = 1
    config_name: str = "default"
    att_threshold: float = 0.75
    score_threshold: float = 0.4
    fee_overdue_days: int = 30
    max_attempts: int = 5
    w_att: float = 0.3
    w_ass: float = 0.4
    w_fee: float = 0.2
    w_attempts: float = 0.1

    def __post_init__(self) -> None:
        if self.fee_overdue_days == 0:
            raise ValueError("fee_overdue_days must not be 0: it divides the overdue days")

    @property
    def pass_mark(self) -> float:
        return 100.0 * self.score_threshold
