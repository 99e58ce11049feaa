"""Reference SQL (DuckDB) for the fleet view and the dashboard reports.

Each constant states one job's result over the raw tables registered as views
under their own names.  ``FLEET`` is the shared fleet definition: the
delivered fail_score rescaled onto [0.05, 0.95], rounded to 4 dp and classified.
"""

from pathlib import Path

_PLANS = Path(__file__).resolve().parent
FEATURES = (_PLANS / "feature_build.sql").read_text().split("\n", 2)[2]

LEVEL_ACTIONS = """
    CASE WHEN p >= 0.85e0 THEN 'CRITICAL' WHEN p >= 0.60e0 THEN 'HIGH' WHEN p >= 0.35e0 THEN 'MEDIUM' ELSE 'LOW' END"""

FLEET = f"""
fleet_scale AS (SELECT min(fail_score) AS mn, max(fail_score) AS mx FROM fleet_assets),
fleet_p AS (
  SELECT a.*, round_even(CASE WHEN fail_score IS NULL THEN NULL WHEN mx = mn THEN 0.05e0
                              ELSE 0.05e0 + 0.9e0 * (fail_score - mn) / (mx - mn) END * 10000e0, 0) / 10000e0 AS p
  FROM fleet_assets a, fleet_scale),
fleet_l AS (SELECT *, {LEVEL_ACTIONS} AS risk_level FROM fleet_p),
fleet AS (
  SELECT asset_id, division, device_type, criticality, building,
         round_even((DATE '2027-01-01' - install_date) / 365e0 * 100e0, 0) / 100e0 AS lifecycle_age_yrs,
         CAST(DATE '2027-01-01' - last_maintenance_date AS BIGINT) AS days_since_maintenance,
         will_fail,
         CASE WHEN isfinite(battery_health_pct) OR isinf(battery_health_pct) THEN battery_health_pct END AS battery_health_pct,
         CASE WHEN isfinite(battery_age_yrs) OR isinf(battery_age_yrs) THEN battery_age_yrs END AS battery_age_yrs,
         CASE WHEN isfinite(ups_load_pct) OR isinf(ups_load_pct) THEN ups_load_pct END AS ups_load_pct,
         CASE WHEN isfinite(ups_runtime_min) OR isinf(ups_runtime_min) THEN ups_runtime_min END AS ups_runtime_min,
         p AS failure_probability,
         risk_level,
         CASE risk_level WHEN 'CRITICAL' THEN 'Emergency response — engage L3 and vendor immediately'
                         WHEN 'HIGH' THEN 'Immediate maintenance — escalate to L2'
                         WHEN 'MEDIUM' THEN 'Schedule maintenance within 48 hours'
                         ELSE 'Monitor — standard patrol cycle' END AS recommended_action
  FROM fleet_l)"""

DISPLAY = """
display AS (
  SELECT *,
         CASE risk_level WHEN 'CRITICAL' THEN 'L3 — Critical' WHEN 'HIGH' THEN 'L2 — Urgent' WHEN 'MEDIUM' THEN 'L1 — Maintenance' END AS tier,
         CASE risk_level WHEN 'CRITICAL' THEN 'Immediate Intervention' WHEN 'HIGH' THEN 'Escalate within 24 hours'
                         WHEN 'MEDIUM' THEN 'Schedule Maintenance' END AS required_action,
         CASE risk_level WHEN 'CRITICAL' THEN 'Emergency' WHEN 'HIGH' THEN 'Urgent' WHEN 'MEDIUM' THEN 'Schedule' WHEN 'LOW' THEN 'Healthy' END AS status,
         printf('%.1f', round_even(failure_probability * 100e0 * 10e0, 0) / 10e0) || '%' AS risk_text,
         CASE WHEN device_type = 'UPS' THEN
                CASE risk_level WHEN 'CRITICAL' THEN 'Battery critically degraded — replace immediately'
                                WHEN 'HIGH' THEN 'Battery exceeded lifecycle threshold'
                                WHEN 'MEDIUM' THEN 'Battery approaching end of life'
                                WHEN 'LOW' THEN 'Battery in normal condition' END
              WHEN device_type = 'Router' THEN
                CASE risk_level WHEN 'CRITICAL' THEN 'Critical CPU overload and packet loss'
                                WHEN 'HIGH' THEN 'High CPU load and network instability'
                                WHEN 'MEDIUM' THEN 'Elevated CPU — monitor closely'
                                WHEN 'LOW' THEN 'Normal operation' END
              ELSE
                CASE risk_level WHEN 'CRITICAL' THEN 'Critical port errors and bandwidth saturation'
                                WHEN 'HIGH' THEN 'High bandwidth and port errors detected'
                                WHEN 'MEDIUM' THEN 'Elevated bandwidth — schedule inspection'
                                WHEN 'LOW' THEN 'Normal operation' END END AS issue_summary,
         round_even(lifecycle_age_yrs * 10e0, 0) / 10e0 AS age_yrs,
         CASE risk_level WHEN 'CRITICAL' THEN 0 WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'LOW' THEN 3 ELSE 4 END AS level_rank
  FROM fleet)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


FLEET_VIEW = _with(FLEET) + "SELECT * FROM fleet"

FLEET_HEALTH_VIEW = _with(FLEET, f"features AS ({FEATURES})") + """
SELECT fleet.*, f.avg_cpu, f.avg_mem, f.avg_latency, f.avg_packet_loss_pct, f.alarm_count_30d,
       f.avg_battery_health, f.avg_ups_load, f.avg_ups_runtime
FROM fleet LEFT JOIN features f USING (asset_id)"""

CLASSIFY_EXTERNAL_SCORES = f"""
WITH s AS (
  SELECT asset_id, scored_at, score_source,
         round_even(CASE WHEN isfinite(failure_probability) OR isinf(failure_probability) THEN failure_probability END * 10000e0, 0) / 10000e0 AS p
  FROM external_risk_scores),
l AS (SELECT *, {LEVEL_ACTIONS} AS risk_level FROM s)
SELECT asset_id, scored_at, score_source, p AS failure_probability, risk_level,
       CASE risk_level WHEN 'CRITICAL' THEN 'Emergency response — engage L3 and vendor immediately'
                       WHEN 'HIGH' THEN 'Immediate maintenance — escalate to L2'
                       WHEN 'MEDIUM' THEN 'Schedule maintenance within 48 hours'
                       ELSE 'Monitor — standard patrol cycle' END AS recommended_action
FROM l"""

FILTER_FLEET = _with(FLEET) + """
SELECT * FROM fleet
WHERE division IN ('Eastmere', 'Westholm') AND device_type IN ('Router', 'UPS') AND risk_level IN ('CRITICAL', 'HIGH')"""

ISSUE_SUMMARY = _with(FLEET, DISPLAY) + "SELECT asset_id, device_type, risk_level, issue_summary FROM display"

BATTERY_STATUS = _with(FLEET) + """
SELECT asset_id, division, battery_age_yrs,
       CASE WHEN battery_age_yrs IS NULL THEN NULL WHEN battery_age_yrs < 2.0e0 THEN 'Good'
            WHEN battery_age_yrs < 3.5e0 THEN 'Monitor' ELSE 'Replace' END AS battery_status
FROM fleet WHERE device_type = 'UPS'"""

RISK_LABELS = _with(FLEET, DISPLAY) + "SELECT asset_id, risk_level, tier, required_action, status, risk_text FROM display"

LIST_DIVISIONS = _with(FLEET) + "SELECT DISTINCT division FROM fleet WHERE division IS NOT NULL ORDER BY division"

FLEET_KPIS = _with(FLEET) + """
SELECT count(*) AS total_assets,
       count(*) FILTER (WHERE risk_level = 'CRITICAL') AS critical,
       count(*) FILTER (WHERE risk_level = 'HIGH') AS high,
       count(*) FILTER (WHERE risk_level = 'MEDIUM') AS medium,
       count(*) FILTER (WHERE risk_level = 'LOW') AS low,
       count(DISTINCT division) FILTER (WHERE risk_level = 'CRITICAL') AS critical_divisions,
       count(*) FILTER (WHERE device_type = 'UPS' AND risk_level IN ('CRITICAL', 'HIGH')) AS ups_at_risk,
       count(*) FILTER (WHERE device_type IN ('Router', 'Switch') AND risk_level IN ('CRITICAL', 'HIGH')) AS network_at_risk,
       count(*) FILTER (WHERE device_type = 'UPS' AND battery_age_yrs >= 3.5e0) AS batteries_due
FROM fleet"""

DIVISION_RISK_SUMMARY = _with(FLEET) + """
SELECT division, count(*) AS total,
       count(*) FILTER (WHERE risk_level = 'CRITICAL') AS critical,
       count(*) FILTER (WHERE risk_level = 'HIGH') AS high,
       count(*) FILTER (WHERE risk_level = 'MEDIUM') AS medium,
       CASE WHEN count(*) FILTER (WHERE risk_level = 'CRITICAL') > 0 THEN 'Critical'
            WHEN count(*) FILTER (WHERE risk_level = 'HIGH') > 0 THEN 'High'
            WHEN count(*) FILTER (WHERE risk_level = 'MEDIUM') > 0 THEN 'Medium' ELSE 'Normal' END AS status
FROM fleet WHERE division IS NOT NULL GROUP BY division
ORDER BY critical DESC, high DESC, medium DESC, division"""

DIVISION_RISK_DRIVER = _with(FLEET) + """,
c AS (
  SELECT division,
         count(*) FILTER (WHERE device_type = 'UPS' AND risk_level IN ('CRITICAL', 'HIGH')) AS u,
         count(*) FILTER (WHERE device_type IN ('Router', 'Switch') AND risk_level IN ('CRITICAL', 'HIGH')) AS n
  FROM fleet WHERE division IS NOT NULL GROUP BY division),
d AS (
  SELECT *, CASE WHEN u + n = 0 THEN 'none' WHEN n = 0 THEN 'ups_only' WHEN u = 0 THEN 'network_only'
                 WHEN u / (u + n) > 0.60e0 THEN 'ups_led' WHEN n / (u + n) > 0.60e0 THEN 'network_led'
                 ELSE 'mixed' END AS driver
  FROM c)
SELECT division, u AS ups_at_risk, n AS network_at_risk, driver,
       CASE driver
         WHEN 'none' THEN 'No critical issues detected in this division.'
         WHEN 'ups_led' THEN 'Risk is driven by ' || u || ' UPS units exceeding battery lifecycle threshold, with ' || n || ' network devices also requiring attention.'
         WHEN 'network_led' THEN 'Risk is driven by ' || n || ' network devices showing load instability, with ' || u || ' UPS units also requiring attention.'
         WHEN 'mixed' THEN 'Risk is driven by ' || u || ' UPS units and ' || n || ' network devices, all requiring immediate intervention.'
         WHEN 'ups_only' THEN 'Risk is driven by ' || u || ' UPS units with battery degradation requiring immediate replacement.'
         ELSE 'Risk is driven by ' || n || ' network devices showing instability requiring immediate investigation.' END AS insight
FROM d"""

DIVISION_DEVICE_EXPOSURE = _with(FLEET) + """
SELECT division,
       count(*) FILTER (WHERE device_type = 'Router' AND risk_level IN ('CRITICAL', 'HIGH')) AS router_at_risk,
       count(*) FILTER (WHERE device_type = 'Router') AS router_total,
       count(*) FILTER (WHERE device_type = 'Switch' AND risk_level IN ('CRITICAL', 'HIGH')) AS switch_at_risk,
       count(*) FILTER (WHERE device_type = 'Switch') AS switch_total,
       count(*) FILTER (WHERE device_type = 'UPS' AND risk_level IN ('CRITICAL', 'HIGH')) AS ups_at_risk,
       count(*) FILTER (WHERE device_type = 'UPS') AS ups_total
FROM fleet WHERE division IS NOT NULL GROUP BY division"""

DIVISION_KPIS = _with(FLEET) + """,
k AS (
  SELECT division, count(*) AS devices,
         count(*) FILTER (WHERE risk_level = 'CRITICAL') AS critical,
         count(*) FILTER (WHERE risk_level = 'HIGH') AS high,
         count(*) FILTER (WHERE risk_level = 'MEDIUM') AS medium,
         count(*) FILTER (WHERE risk_level = 'LOW') AS low,
         count(*) FILTER (WHERE device_type = 'UPS' AND battery_age_yrs >= 3.5e0) AS batteries_due
  FROM fleet WHERE division IS NOT NULL GROUP BY division),
t AS (SELECT division, count(*) AS open_tickets FROM service_tickets WHERE status IN ('Open', 'In Progress') GROUP BY division)
SELECT k.*, coalesce(t.open_tickets, 0) AS open_tickets FROM k LEFT JOIN t USING (division)"""

DEVICE_TYPE_SUMMARY = _with(FLEET) + """
SELECT device_type, count(*) AS total,
       count(*) FILTER (WHERE risk_level = 'CRITICAL') AS critical,
       count(*) FILTER (WHERE risk_level = 'HIGH') AS high,
       count(*) FILTER (WHERE risk_level = 'MEDIUM') AS medium,
       count(*) FILTER (WHERE risk_level = 'LOW') AS low
FROM fleet GROUP BY device_type"""

RISK_DISTRIBUTION = _with(FLEET) + """
SELECT 'all' AS grouping, NULL::VARCHAR AS division, NULL::VARCHAR AS device_type, risk_level, count(*) AS asset_count FROM fleet GROUP BY risk_level
UNION ALL
SELECT 'division', division, NULL, risk_level, count(*) FROM fleet GROUP BY division, risk_level
UNION ALL
SELECT 'device_type', NULL, device_type, risk_level, count(*) FROM fleet GROUP BY device_type, risk_level
UNION ALL
SELECT 'division_device_type', division, device_type, risk_level, count(*) FROM fleet GROUP BY division, device_type, risk_level"""

BATTERY_STATUS_COUNTS = _with(FLEET) + """
SELECT division,
       count(*) FILTER (WHERE battery_age_yrs < 2.0e0) AS good,
       count(*) FILTER (WHERE battery_age_yrs >= 2.0e0 AND battery_age_yrs < 3.5e0) AS monitor,
       count(*) FILTER (WHERE battery_age_yrs >= 3.5e0) AS replace,
       count(*) AS ups_total
FROM fleet WHERE device_type = 'UPS' AND division IS NOT NULL GROUP BY division"""

BATTERIES_DUE_BY_DIVISION = _with(FLEET) + """
SELECT division, count(*) AS batteries_due
FROM fleet WHERE device_type = 'UPS' AND battery_age_yrs >= 3.5e0 AND division IS NOT NULL GROUP BY division"""

NETWORK_HEALTH = (
    _with(FLEET, f"features AS ({FEATURES})")
    + """,
h AS (
  SELECT fleet.device_type, f.avg_cpu, f.avg_mem, f.avg_latency, f.avg_packet_loss_pct
  FROM fleet LEFT JOIN features f USING (asset_id) WHERE fleet.device_type IN ('Router', 'Switch')),
m AS (
  SELECT count(*) AS device_count,
         CAST(sum(CAST(avg_cpu AS DECIMAL(38,6))) AS DOUBLE) / count(avg_cpu) AS mean_cpu,
         CAST(sum(CAST(avg_mem AS DECIMAL(38,6))) AS DOUBLE) / count(avg_mem) AS mean_mem,
         CAST(sum(CAST(avg_latency AS DECIMAL(38,6))) AS DOUBLE) / count(avg_latency) AS mean_latency,
         CAST(sum(CAST(avg_packet_loss_pct AS DECIMAL(38,6))) AS DOUBLE) / count(avg_packet_loss_pct) AS mean_packet_loss
  FROM h)
SELECT *, coalesce(mean_cpu > 80, false) AS cpu_high, coalesce(mean_mem > 85, false) AS mem_high,
       coalesce(mean_latency > 400, false) AS latency_slow, coalesce(mean_packet_loss > 1, false) AS loss_high
FROM m WHERE device_count > 0"""
)

UPS_HEALTH = _with(FLEET) + """,
m AS (
  SELECT count(*) AS device_count,
         CAST(sum(CAST(battery_health_pct AS DECIMAL(38,6))) AS DOUBLE) / count(battery_health_pct) AS mean_battery_health,
         CAST(sum(CAST(ups_load_pct AS DECIMAL(38,6))) AS DOUBLE) / count(ups_load_pct) AS mean_load,
         CAST(sum(CAST(ups_runtime_min AS DECIMAL(38,6))) AS DOUBLE) / count(ups_runtime_min) AS mean_runtime,
         count(*) FILTER (WHERE battery_age_yrs >= 3.5e0) AS batteries_due
  FROM fleet WHERE device_type = 'UPS')
SELECT device_count, mean_battery_health, mean_load, mean_runtime,
       coalesce(mean_battery_health < 80, false) AS battery_low, coalesce(mean_load > 80, false) AS load_high,
       coalesce(mean_runtime < 10, false) AS runtime_low, batteries_due
FROM m WHERE device_count > 0"""

SCORE_SUMMARY = _with(FLEET) + """
SELECT count(*) AS n, min(failure_probability) AS min_probability, max(failure_probability) AS max_probability,
       CAST(sum(CAST(failure_probability AS DECIMAL(38,6))) AS DOUBLE) / count(failure_probability) AS mean_probability,
       count(*) FILTER (WHERE will_fail = 1) AS positives,
       CAST(count(*) FILTER (WHERE will_fail = 1) AS DOUBLE) / nullif(count(*), 0) AS positive_rate
FROM fleet"""

DATASET_COUNTS = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, 'all' AS grouping, NULL::VARCHAR AS division, NULL::VARCHAR AS device_type, count(*) AS row_count FROM {t}
UNION ALL SELECT '{t}', 'division', division, NULL, count(*) FROM {t} GROUP BY division
UNION ALL SELECT '{t}', 'device_type', NULL, device_type, count(*) FROM {t} GROUP BY device_type"""
    for t in ("fleet_assets", "device_alarms", "service_tickets", "device_daily_metrics")
)

ACTION_QUEUE = _with(FLEET, DISPLAY) + """
SELECT asset_id, division, device_type, risk_level, failure_probability, tier, required_action
FROM display WHERE risk_level IN ('CRITICAL', 'HIGH', 'MEDIUM')
ORDER BY level_rank, failure_probability DESC, asset_id"""

BUILDING_ACTION_PLAN = _with(FLEET, DISPLAY) + """
SELECT asset_id, building, device_type, risk_level, failure_probability, issue_summary, tier, required_action
FROM display WHERE division = 'Eastmere' AND risk_level IN ('CRITICAL', 'HIGH', 'MEDIUM')
ORDER BY level_rank, failure_probability DESC, asset_id"""

DIVISION_ACTION_LIST = _with(FLEET, DISPLAY) + """
SELECT asset_id, device_type, criticality, age_yrs, failure_probability, risk_text, status, recommended_action, days_since_maintenance
FROM display WHERE division = 'Eastmere' AND risk_level IN ('CRITICAL', 'HIGH', 'MEDIUM')
ORDER BY failure_probability DESC, asset_id"""

DEVICE_LIST = _with(FLEET, DISPLAY) + """
SELECT asset_id, division, device_type, criticality, age_yrs, failure_probability, risk_text, status, recommended_action, days_since_maintenance
FROM display
WHERE division IN ('Eastmere', 'Westholm') AND device_type IN ('Router', 'UPS') AND risk_level IN ('CRITICAL', 'HIGH')
ORDER BY failure_probability DESC, asset_id"""

TOP_CRITICAL = _with(FLEET) + """
SELECT asset_id, division, device_type, failure_probability, recommended_action
FROM fleet WHERE risk_level = 'CRITICAL'
ORDER BY failure_probability DESC, asset_id LIMIT 10"""

ORDERED = {"list_divisions", "division_risk_summary", "action_queue", "building_action_plan", "division_action_list", "device_list", "top_critical"}
