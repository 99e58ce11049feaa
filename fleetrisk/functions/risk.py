"""Risk levels and the display texts derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetrisk.functions.numeric import round_half_even
from fleetrisk.settings import (
    ESCALATION_TIERS,
    ISSUE_SUMMARIES,
    RECOMMENDED_ACTIONS,
    REQUIRED_ACTIONS,
    RISK_THRESHOLDS,
    STATUS_WORDS,
)


def _lookup(key: Column, table: dict, default=None) -> Column:
    expr = None
    for k, v in table.items():
        expr = F.when(key == F.lit(k), F.lit(v)) if expr is None else expr.when(key == F.lit(k), F.lit(v))
    return expr.otherwise(F.lit(default))


def risk_level(p: Column, thresholds: dict | None = None) -> Column:
    """CRITICAL, HIGH, MEDIUM or LOW from a probability; NULL gives LOW."""
    t = thresholds or RISK_THRESHOLDS
    return (
        F.when(p >= F.lit(t["CRITICAL"]), F.lit("CRITICAL"))
        .when(p >= F.lit(t["HIGH"]), F.lit("HIGH"))
        .when(p >= F.lit(t["MEDIUM"]), F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )


def recommended_action(level: Column) -> Column:
    """Recommended action text for a risk level."""
    return _lookup(level, RECOMMENDED_ACTIONS)


def escalation_tier(level: Column) -> Column:
    """Escalation tier for a risk level (NULL for LOW)."""
    return _lookup(level, ESCALATION_TIERS)


def required_action(level: Column) -> Column:
    """Required action for a risk level (NULL for LOW)."""
    return _lookup(level, REQUIRED_ACTIONS)


def status_word(level: Column) -> Column:
    """Status word for a risk level."""
    return _lookup(level, STATUS_WORDS)


def level_rank(level: Column) -> Column:
    """Sort rank of a level: CRITICAL 0, HIGH 1, MEDIUM 2, LOW 3, anything else 4."""
    return _lookup(level, {"CRITICAL": 0, "HIGH": 1, "MEDIUM": 2, "LOW": 3}, 4)


def risk_text(p: Column) -> Column:
    """Probability as percent text with one decimal, e.g. ``87.3%``."""
    return F.concat(F.format_string("%.1f", round_half_even(p * F.lit(100.0), 1)), F.lit("%"))


def issue_summary(device_type: Column, level: Column) -> Column:
    """Fixed issue description; any type but UPS or Router takes the switch wording."""
    ups = _lookup(level, ISSUE_SUMMARIES["UPS"])
    router = _lookup(level, ISSUE_SUMMARIES["Router"])
    other = _lookup(level, ISSUE_SUMMARIES["Switch"])
    return F.when(device_type == F.lit("UPS"), ups).when(device_type == F.lit("Router"), router).otherwise(other)


def classify_probability(p: Column, thresholds: dict | None = None) -> tuple[Column, Column, Column]:
    """(rounded probability, risk level, recommended action), rounding to 4 dp first."""
    rounded = round_half_even(p, 4)
    level = risk_level(rounded, thresholds)
    return rounded, level, recommended_action(level)
