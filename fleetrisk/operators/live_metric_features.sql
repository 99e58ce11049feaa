-- Per-asset features over the daily history and every live reading.
WITH d AS (
  SELECT * REPLACE (CASE WHEN isfinite(avg_cpu_pct) OR isinf(avg_cpu_pct) THEN avg_cpu_pct END AS avg_cpu_pct,
                    CASE WHEN isfinite(avg_latency_ms) OR isinf(avg_latency_ms) THEN avg_latency_ms END AS avg_latency_ms)
  FROM device_daily_metrics QUALIFY row_number() OVER (PARTITION BY asset_id, "date") = 1),
w AS (
  SELECT asset_id, error_count, warning_count, avg_cpu_pct, avg_mem_pct, avg_latency_ms, auth_failure_count, open_change_requests,
         coalesce(error_count > 10, false) AS errors,
         CASE WHEN row_number() OVER (PARTITION BY asset_id ORDER BY "date") <= 6 THEN 0e0
              ELSE round_even((avg_mem_pct - lag(avg_mem_pct, 6) OVER (PARTITION BY asset_id ORDER BY "date")) * 100e0, 0) / 100e0 END AS trend
  FROM d
  UNION ALL
  SELECT asset_id, error_count, warning_count, avg_cpu_pct, avg_mem_pct, avg_latency_ms, auth_failure_count, open_change_requests, false, memory_pressure_trend
  FROM live_metric_feed),
s AS (SELECT *, errors OR coalesce(avg_cpu_pct > 85, false) OR coalesce(avg_mem_pct > 90, false) OR coalesce(avg_latency_ms > 400, false) AS spike FROM w)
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
       sum(open_change_requests) AS open_change_requests
FROM s
GROUP BY asset_id
