"""Declared schemas of the raw fleet tables.

Each table is a flat struct.  Readers select and cast exactly these columns, so
extra stored columns are ignored and a missing one fails with its name.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()
B = T.BooleanType()
TS = T.TimestampType()
DT = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FLEET_ASSETS = _struct(
    ("asset_id", S), ("serial_number", S), ("division", S), ("device_type", S), ("model", S),
    ("install_date", DT), ("criticality", S), ("last_maintenance_date", DT),
    ("maintenance_count", L), ("failure_history_count", L),
    ("battery_health_pct", D), ("battery_age_yrs", D), ("ups_load_pct", D), ("ups_runtime_min", D),
    ("building", S), ("thermal_stress", D), ("load_stress", D), ("fail_score", D), ("will_fail", L),
)

DEVICE_ALARMS = _struct(
    ("alarm_id", S), ("asset_id", S), ("division", S), ("device_type", S), ("timestamp", TS),
    ("severity", S), ("event_type", S), ("location", S), ("recurrence_count", L),
    ("acknowledged", B), ("packet_loss_pct", D),
)

SERVICE_TICKETS = _struct(
    ("ticket_id", S), ("asset_id", S), ("division", S), ("device_type", S), ("alarm_id", S),
    ("open_time", TS), ("priority", S), ("status", S), ("assignment_group", S),
    ("resolution_time_hrs", D), ("reopened", B), ("days_since_last_change", L),
)

DEVICE_DAILY_METRICS = _struct(
    ("asset_id", S), ("division", S), ("device_type", S), ("date", DT),
    ("error_count", L), ("warning_count", L), ("avg_cpu_pct", D), ("avg_mem_pct", D),
    ("avg_latency_ms", D), ("auth_failure_count", L), ("open_change_requests", L),
    ("battery_health_pct", D), ("ups_load_pct", D), ("ups_runtime_min", D),
)

LIVE_ALARM_FEED = _struct(
    ("alarm_id", S), ("asset_id", S), ("timestamp", TS), ("severity", S), ("event_type", S),
    ("device_type", S), ("location", S), ("recurrence_count", L), ("acknowledged", B),
    ("packet_loss_pct", D), ("generated_at", TS),
)

LIVE_METRIC_FEED = _struct(
    ("asset_id", S), ("date", DT), ("error_count", L), ("warning_count", L),
    ("avg_cpu_pct", D), ("avg_mem_pct", D), ("avg_latency_ms", D), ("auth_failure_count", L),
    ("memory_pressure_trend", D), ("open_change_requests", L), ("generated_at", TS),
)

EXTERNAL_RISK_SCORES = _struct(
    ("asset_id", S), ("scored_at", TS), ("failure_probability", D), ("score_source", S),
)

SCHEMAS: dict[str, T.StructType] = {
    "fleet_assets": FLEET_ASSETS,
    "device_alarms": DEVICE_ALARMS,
    "service_tickets": SERVICE_TICKETS,
    "device_daily_metrics": DEVICE_DAILY_METRICS,
    "live_alarm_feed": LIVE_ALARM_FEED,
    "live_metric_feed": LIVE_METRIC_FEED,
    "external_risk_scores": EXTERNAL_RISK_SCORES,
}

# Columns a table may lack; they are then filled with NULL.
OPTIONAL_COLUMNS: dict[str, tuple[str, ...]] = {
    "device_daily_metrics": ("battery_health_pct", "ups_load_pct", "ups_runtime_min"),
}

UPS_METRIC_COLUMNS = ("battery_health_pct", "ups_load_pct", "ups_runtime_min")
