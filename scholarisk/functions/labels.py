"""Risk tiers: normalising saved free-text labels and tiering probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scholarisk.config import (MODEL_HIGH_CUTOFF, MODEL_MEDIUM_CUTOFF, RULE_ADVICE,
                               RULE_HIGH_CUTOFF, RULE_MEDIUM_CUTOFF)
from scholarisk.functions.parsing import INVISIBLE_CHARS, as_col

# Tier names in rising order of risk with their rank.
TIER_RANKS = {"Low": 1, "Medium": 2, "High": 3}

# Coloured circles used as tier symbols in saved reports.
TIER_SYMBOLS = {"Low": "\U0001F7E2", "Medium": "\U0001F7E1", "High": "\U0001F534"}


def normalize_risk_label(c: Column | str) -> Column:
    """Tier named by a saved risk label, or null when the label names none.

    Invisible characters are removed and white space trimmed.  A coloured
    circle decides first (green, yellow, red); otherwise the words high, med
    and low, in that order and in any case.
    """
    cleaned = F.regexp_replace(F.translate(as_col(c), INVISIBLE_CHARS, ""), r"^\s+|\s+$", "")
    lowered = F.lower(cleaned)
    return (F.when(cleaned.contains(TIER_SYMBOLS["Low"]), F.lit("Low"))
            .when(cleaned.contains(TIER_SYMBOLS["Medium"]), F.lit("Medium"))
            .when(cleaned.contains(TIER_SYMBOLS["High"]), F.lit("High"))
            .when(lowered.contains("high"), F.lit("High"))
            .when(lowered.contains("med"), F.lit("Medium"))
            .when(lowered.contains("low"), F.lit("Low")))


def tier_rank(tier: Column | str) -> Column:
    """1, 2, 3 for Low, Medium, High; null otherwise."""
    t = as_col(tier)
    return (F.when(t == "Low", F.lit(1)).when(t == "Medium", F.lit(2))
            .when(t == "High", F.lit(3)))


def model_risk_level(p: Column | str) -> Column:
    """Model-path tier text: High Risk from 0.7, Medium Risk from 0.5, else Low Risk."""
    prob = as_col(p)
    return (F.when(prob >= MODEL_HIGH_CUTOFF, F.lit("High Risk"))
            .when(prob >= MODEL_MEDIUM_CUTOFF, F.lit("Medium Risk"))
            .otherwise(F.lit("Low Risk")))


def model_risk_score(p: Column | str) -> Column:
    """Model-path tier number 3, 2 or 1 on the same cut-offs."""
    prob = as_col(p)
    return (F.when(prob >= MODEL_HIGH_CUTOFF, F.lit(3))
            .when(prob >= MODEL_MEDIUM_CUTOFF, F.lit(2)).otherwise(F.lit(1)))


def rule_tier(score: Column | str) -> Column:
    """Rule-path tier: Low below 0.4, Medium below 0.7, else High, at 12 places."""
    s = F.bround(as_col(score), 12)
    return (F.when(s < RULE_MEDIUM_CUTOFF, F.lit("Low"))
            .when(s < RULE_HIGH_CUTOFF, F.lit("Medium")).otherwise(F.lit("High")))


def rule_advice(tier: Column | str) -> Column:
    """Fixed advice text of a rule tier."""
    t = as_col(tier)
    expr = None
    for name, text in RULE_ADVICE.items():
        expr = (F.when(t == name, F.lit(text)) if expr is None
                else expr.when(t == name, F.lit(text)))
    return expr


def percent_2dp(c: Column | str) -> Column:
    """100 times a fraction, rounded half-even to 2 places.

    The product is first rounded to 9 places, so that floating-point noise
    from summation order (which varies with partitioning) cannot move a value
    that is exactly halfway, such as 18.925, to the other side.
    """
    return F.bround(F.bround(as_col(c) * 100.0, 9), 2)
