"""Thresholds, labels and fixed texts shared by every job.

The values below define what the reports and scores mean, so they are kept in
one place and passed around as a frozen object rather than repeated inline.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Risk levels, most urgent first, with the lower probability bound of each.
RISK_LEVELS = ("CRITICAL", "HIGH", "MEDIUM", "LOW")
RISK_THRESHOLDS = {"CRITICAL": 0.85, "HIGH": 0.60, "MEDIUM": 0.35}

# Recommended action per risk level.
RECOMMENDED_ACTIONS = {
    "CRITICAL": "Emergency response — engage L3 and vendor immediately",
    "HIGH": "Immediate maintenance — escalate to L2",
    "MEDIUM": "Schedule maintenance within 48 hours",
    "LOW": "Monitor — standard patrol cycle",
}

# Escalation tier, required action and status word per risk level (LOW has no tier).
ESCALATION_TIERS = {"CRITICAL": "L3 — Critical", "HIGH": "L2 — Urgent", "MEDIUM": "L1 — Maintenance"}
REQUIRED_ACTIONS = {
    "CRITICAL": "Immediate Intervention",
    "HIGH": "Escalate within 24 hours",
    "MEDIUM": "Schedule Maintenance",
}
STATUS_WORDS = {"CRITICAL": "Emergency", "HIGH": "Urgent", "MEDIUM": "Schedule", "LOW": "Healthy"}

# Numeric scores of the register's categorical columns.
CRITICALITY_SCORES = {"Critical": 4, "High": 3, "Medium": 2, "Low": 1}
DEVICE_TYPE_SCORES = {"Router": 3, "Switch": 2, "UPS": 1}

# Device families.
NETWORK_TYPES = ("Router", "Switch")
DEVICE_TYPES = ("Router", "Switch", "UPS")
AT_RISK_LEVELS = ("CRITICAL", "HIGH")
ACTION_LEVELS = ("CRITICAL", "HIGH", "MEDIUM")

# Ticket statuses that count as open ("On Hold" does not).
OPEN_TICKET_STATUSES = ("Open", "In Progress")
P1_PRIORITY = "P1 - Critical"

# Building rotation used when the register has no building for an asset,
# indexed by asset number mod 5.
DEFAULT_BUILDINGS = ("Server-01", "IT-Building", "Admin-Block", "Operations-01", "Comm-Center")

# Fixed issue descriptions by device type and risk level; any type other than
# UPS or Router takes the switch wording.
ISSUE_SUMMARIES = {
    "UPS": {
        "CRITICAL": "Battery critically degraded — replace immediately",
        "HIGH": "Battery exceeded lifecycle threshold",
        "MEDIUM": "Battery approaching end of life",
        "LOW": "Battery in normal condition",
    },
    "Router": {
        "CRITICAL": "Critical CPU overload and packet loss",
        "HIGH": "High CPU load and network instability",
        "MEDIUM": "Elevated CPU — monitor closely",
        "LOW": "Normal operation",
    },
    "Switch": {
        "CRITICAL": "Critical port errors and bandwidth saturation",
        "HIGH": "High bandwidth and port errors detected",
        "MEDIUM": "Elevated bandwidth — schedule inspection",
        "LOW": "Normal operation",
    },
}

# Sentences explaining what drives a division's risk; {u} is the number of
# at-risk UPS units and {n} the number of at-risk network devices.
RISK_DRIVER_TEXTS = {
    "none": "No critical issues detected in this division.",
    "ups_led": "Risk is driven by {u} UPS units exceeding battery lifecycle threshold, "
    "with {n} network devices also requiring attention.",
    "network_led": "Risk is driven by {n} network devices showing load instability, "
    "with {u} UPS units also requiring attention.",
    "mixed": "Risk is driven by {u} UPS units and {n} network devices, all requiring immediate intervention.",
    "ups_only": "Risk is driven by {u} UPS units with battery degradation requiring immediate replacement.",
    "network_only": "Risk is driven by {n} network devices showing instability requiring immediate investigation.",
}

# The 29 model inputs, in the order the models use.
MODEL_INPUTS = (
    "lifecycle_age_yrs",
    "days_since_maintenance",
    "maintenance_count",
    "criticality_score",
    "mtbf_days",
    "failure_history_count",
    "alarm_count_total",
    "alarm_count_critical",
    "alarm_count_30d",
    "alarm_recurrence_avg",
    "alarm_unacknowledged_pct",
    "avg_packet_loss_pct",
    "ticket_count",
    "ticket_p1_count",
    "ticket_unresolved",
    "avg_resolution_hrs",
    "ticket_recurrence_avg",
    "reopened_pct",
    "days_since_last_change",
    "log_anomaly_days",
    "log_error_total",
    "avg_cpu",
    "avg_mem",
    "avg_latency",
    "auth_failures_total",
    "anomaly_spike_count",
    "memory_pressure_trend",
    "open_change_requests",
    "alarm_to_ticket_ratio",
)


@dataclass(frozen=True)
class Settings:
    """Tunable parameters with their defaults."""

    as_of: dt.date = dt.date(2027, 1, 1)
    recent_days: int = 30
    ticket_recurrence_days: int = 30
    battery_due_age: float = 3.5
    battery_monitor_age: float = 2.0
    battery_penalty: float = 0.2
    spike_cpu: float = 85.0
    spike_mem: float = 90.0
    spike_latency: float = 400.0
    spike_errors: int = 10
    driver_share: float = 0.60
    probability_lo: float = 0.05
    probability_hi: float = 0.95
    top_share: float = 0.10
    test_share: float = 0.25
    seed: int = 42
    network_cpu_high: float = 80.0
    network_mem_high: float = 85.0
    network_latency_slow: float = 400.0
    network_loss_high: float = 1.0
    ups_battery_low: float = 80.0
    ups_load_high: float = 80.0
    ups_runtime_low: float = 10.0
    live_watermark: str = "30 minutes"
    live_trigger: str = "15 minutes"
    forest_trees: int = 200
    forest_sample: int = 256
    gbt_rounds: int = 300
    gbt_depth: int = 6
    gbt_rate: float = 0.05
    gbt_min_leaf: int = 20
    folds: int = 5
    risk_thresholds: dict = field(default_factory=lambda: dict(RISK_THRESHOLDS))


DEFAULT = Settings()
