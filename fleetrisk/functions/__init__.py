"""Column expressions shared by batch jobs and streams."""

from fleetrisk.functions.numeric import clip, exact_mean, exact_sum, round_half_even
from fleetrisk.functions.risk import recommended_action, risk_level

__all__ = ["clip", "exact_mean", "exact_sum", "round_half_even", "recommended_action", "risk_level"]
