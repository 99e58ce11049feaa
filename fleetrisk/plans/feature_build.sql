-- The feature table: register columns, then alarm, ticket, metric and UPS features per registered asset,
-- the tickets-over-alarms ratio, and every missing number as 0.
WITH base AS (
  SELECT asset_id, division, device_type,
         round_even((DATE '2027-01-01' - install_date) / 365e0 * 100e0, 0) / 100e0 AS lifecycle_age_yrs,
         CAST(DATE '2027-01-01' - last_maintenance_date AS BIGINT) AS days_since_maintenance,
         maintenance_count, criticality, will_fail,
         round_even(least(greatest(365e0 / (maintenance_count + 1), 30e0), 730e0) * 10e0, 0) / 10e0 AS mtbf_days,
         failure_history_count,
         CASE WHEN isfinite(battery_health_pct) OR isinf(battery_health_pct) THEN battery_health_pct END AS battery_health_pct,
         CASE WHEN isfinite(battery_age_yrs) OR isinf(battery_age_yrs) THEN battery_age_yrs END AS battery_age_yrs,
         CASE WHEN isfinite(ups_load_pct) OR isinf(ups_load_pct) THEN ups_load_pct END AS ups_load_pct,
         CASE WHEN isfinite(ups_runtime_min) OR isinf(ups_runtime_min) THEN ups_runtime_min END AS ups_runtime_min,
         fail_score,
         CAST(CASE criticality WHEN 'Critical' THEN 4 WHEN 'High' THEN 3 WHEN 'Medium' THEN 2 WHEN 'Low' THEN 1 END AS BIGINT) AS criticality_score,
         CAST(CASE device_type WHEN 'Router' THEN 3 WHEN 'Switch' THEN 2 WHEN 'UPS' THEN 1 END AS BIGINT) AS device_type_score
  FROM fleet_assets),
a AS (
  SELECT * REPLACE (CASE WHEN isfinite(packet_loss_pct) OR isinf(packet_loss_pct) THEN packet_loss_pct END AS packet_loss_pct)
  FROM device_alarms QUALIFY row_number() OVER (PARTITION BY alarm_id) = 1),
cut AS (SELECT max("timestamp") - INTERVAL 30 DAY AS cut FROM a),
af AS (
  SELECT asset_id,
         count(*) AS alarm_count_total,
         count(*) FILTER (WHERE severity = 'Critical') AS alarm_count_critical,
         count(*) FILTER (WHERE "timestamp" >= cut) AS alarm_count_30d,
         round_even(CAST(sum(CAST(recurrence_count AS DECIMAL(38,6))) * 100 AS DOUBLE) / count(recurrence_count), 0) / 100e0 AS alarm_recurrence_avg,
         CAST(count(*) FILTER (WHERE NOT acknowledged) AS DOUBLE) * 100e0 / count(*) AS alarm_unacknowledged_pct,
         round_even(CAST(sum(CAST(packet_loss_pct AS DECIMAL(38,6))) * 100 AS DOUBLE) / count(packet_loss_pct), 0) / 100e0 AS avg_packet_loss_pct
  FROM a, cut GROUP BY asset_id),
tp AS (
  SELECT *, lag(open_time) OVER (PARTITION BY asset_id ORDER BY open_time, ticket_id) AS prev FROM service_tickets),
tr AS (
  SELECT *, sum(CASE WHEN prev IS NOT NULL AND open_time < prev + INTERVAL 30 DAY THEN 1 ELSE 0 END)
              OVER (PARTITION BY asset_id ORDER BY open_time, ticket_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rec,
         CASE WHEN isfinite(resolution_time_hrs) OR isinf(resolution_time_hrs) THEN resolution_time_hrs END AS hrs
  FROM tp),
tf AS (
  SELECT asset_id,
         count(*) AS ticket_count,
         count(*) FILTER (WHERE priority = 'P1 - Critical') AS ticket_p1_count,
         count(*) FILTER (WHERE status IN ('Open', 'In Progress')) AS ticket_unresolved,
         round_even(CAST(sum(CAST(hrs AS DECIMAL(38,6))) * 100 AS DOUBLE) / count(hrs), 0) / 100e0 AS avg_resolution_hrs,
         round_even(CAST(sum(CAST(rec AS DECIMAL(38,6))) * 100 AS DOUBLE) / count(rec), 0) / 100e0 AS ticket_recurrence_avg,
         CAST(count(*) FILTER (WHERE reopened) AS DOUBLE) * 100e0 / count(*) AS reopened_pct,
         min(days_since_last_change) AS days_since_last_change
  FROM tr GROUP BY asset_id),
d AS (
  SELECT * REPLACE (CASE WHEN isfinite(avg_cpu_pct) OR isinf(avg_cpu_pct) THEN avg_cpu_pct END AS avg_cpu_pct,
                    CASE WHEN isfinite(avg_latency_ms) OR isinf(avg_latency_ms) THEN avg_latency_ms END AS avg_latency_ms)
  FROM device_daily_metrics QUALIFY row_number() OVER (PARTITION BY asset_id, "date") = 1),
dw AS (
  SELECT *,
         coalesce(avg_cpu_pct > 85, false) OR coalesce(avg_mem_pct > 90, false)
           OR coalesce(avg_latency_ms > 400, false) OR coalesce(error_count > 10, false) AS spike,
         CASE WHEN row_number() OVER (PARTITION BY asset_id ORDER BY "date") <= 6 THEN 0e0
              ELSE round_even((avg_mem_pct - lag(avg_mem_pct, 6) OVER (PARTITION BY asset_id ORDER BY "date")) * 100e0, 0) / 100e0 END AS trend
  FROM d),
mf AS (
  SELECT asset_id,
         count(*) FILTER (WHERE spike) AS log_anomaly_days,
         sum(error_count) AS log_error_total,
         sum(warning_count) AS log_warning_total,
         round_even(CAST(sum(CAST(avg_cpu_pct AS DECIMAL(38,6))) * 100 AS DOUBLE) / count(avg_cpu_pct), 0) / 100e0 AS avg_cpu,
         round_even(CAST(sum(CAST(avg_mem_pct AS DECIMAL(38,6))) * 100 AS DOUBLE) / count(avg_mem_pct), 0) / 100e0 AS avg_mem,
         round_even(CAST(sum(CAST(avg_latency_ms AS DECIMAL(38,6))) * 10 AS DOUBLE) / count(avg_latency_ms), 0) / 10e0 AS avg_latency,
         sum(auth_failure_count) AS auth_failures_total,
         count(*) FILTER (WHERE spike) AS anomaly_spike_count,
         round_even(CAST(sum(CAST(trend AS DECIMAL(38,6))) * 100 AS DOUBLE) / count(trend), 0) / 100e0 AS memory_pressure_trend,
         sum(open_change_requests) AS open_change_requests,
         round_even(CAST(sum(CAST(battery_health_pct AS DECIMAL(38,6))) * 100 AS DOUBLE) / count(battery_health_pct), 0) / 100e0 AS avg_battery_health,
         round_even(min(battery_health_pct) * 100e0, 0) / 100e0 AS min_battery_health,
         round_even(CAST(sum(CAST(ups_load_pct AS DECIMAL(38,6))) * 100 AS DOUBLE) / count(ups_load_pct), 0) / 100e0 AS avg_ups_load,
         round_even(CAST(sum(CAST(ups_runtime_min AS DECIMAL(38,6))) * 100 AS DOUBLE) / count(ups_runtime_min), 0) / 100e0 AS avg_ups_runtime
  FROM dw GROUP BY asset_id)
SELECT b.asset_id, b.division, b.device_type,
       coalesce(b.lifecycle_age_yrs, 0) AS lifecycle_age_yrs,
       coalesce(b.days_since_maintenance, 0) AS days_since_maintenance,
       coalesce(b.maintenance_count, 0) AS maintenance_count,
       b.criticality,
       coalesce(b.will_fail, 0) AS will_fail,
       coalesce(b.mtbf_days, 0) AS mtbf_days,
       coalesce(b.failure_history_count, 0) AS failure_history_count,
       coalesce(b.battery_health_pct, 0) AS battery_health_pct,
       coalesce(b.battery_age_yrs, 0) AS battery_age_yrs,
       coalesce(b.ups_load_pct, 0) AS ups_load_pct,
       coalesce(b.ups_runtime_min, 0) AS ups_runtime_min,
       coalesce(b.fail_score, 0) AS fail_score,
       coalesce(b.criticality_score, 0) AS criticality_score,
       coalesce(b.device_type_score, 0) AS device_type_score,
       coalesce(af.alarm_count_total, 0) AS alarm_count_total,
       coalesce(af.alarm_count_critical, 0) AS alarm_count_critical,
       coalesce(af.alarm_count_30d, 0) AS alarm_count_30d,
       coalesce(af.alarm_recurrence_avg, 0) AS alarm_recurrence_avg,
       coalesce(af.alarm_unacknowledged_pct, 0) AS alarm_unacknowledged_pct,
       coalesce(af.avg_packet_loss_pct, 0) AS avg_packet_loss_pct,
       coalesce(tf.ticket_count, 0) AS ticket_count,
       coalesce(tf.ticket_p1_count, 0) AS ticket_p1_count,
       coalesce(tf.ticket_unresolved, 0) AS ticket_unresolved,
       coalesce(tf.avg_resolution_hrs, 0) AS avg_resolution_hrs,
       coalesce(tf.ticket_recurrence_avg, 0) AS ticket_recurrence_avg,
       coalesce(tf.reopened_pct, 0) AS reopened_pct,
       coalesce(tf.days_since_last_change, 0) AS days_since_last_change,
       coalesce(mf.log_anomaly_days, 0) AS log_anomaly_days,
       coalesce(mf.log_error_total, 0) AS log_error_total,
       coalesce(mf.log_warning_total, 0) AS log_warning_total,
       coalesce(mf.avg_cpu, 0) AS avg_cpu,
       coalesce(mf.avg_mem, 0) AS avg_mem,
       coalesce(mf.avg_latency, 0) AS avg_latency,
       coalesce(mf.auth_failures_total, 0) AS auth_failures_total,
       coalesce(mf.anomaly_spike_count, 0) AS anomaly_spike_count,
       coalesce(mf.memory_pressure_trend, 0) AS memory_pressure_trend,
       coalesce(mf.open_change_requests, 0) AS open_change_requests,
       coalesce(mf.avg_battery_health, 0) AS avg_battery_health,
       coalesce(mf.min_battery_health, 0) AS min_battery_health,
       coalesce(mf.avg_ups_load, 0) AS avg_ups_load,
       coalesce(mf.avg_ups_runtime, 0) AS avg_ups_runtime,
       coalesce(round_even(CAST(tf.ticket_count AS DOUBLE) / nullif(af.alarm_count_total, 0) * 10000e0, 0) / 10000e0, 0) AS alarm_to_ticket_ratio
FROM base b
LEFT JOIN af USING (asset_id)
LEFT JOIN tf USING (asset_id)
LEFT JOIN mf USING (asset_id)
