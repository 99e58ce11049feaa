-- One row per device-day with the history spike rule (strict thresholds; NULL and NaN never flag).
WITH d AS (
  SELECT * REPLACE (CASE WHEN isfinite(avg_cpu_pct) OR isinf(avg_cpu_pct) THEN avg_cpu_pct END AS avg_cpu_pct,
                    CASE WHEN isfinite(avg_latency_ms) OR isinf(avg_latency_ms) THEN avg_latency_ms END AS avg_latency_ms)
  FROM device_daily_metrics QUALIFY row_number() OVER (PARTITION BY asset_id, "date") = 1)
SELECT asset_id, "date",
       coalesce(avg_cpu_pct > 85, false) OR coalesce(avg_mem_pct > 90, false)
       OR coalesce(avg_latency_ms > 400, false) OR coalesce(error_count > 10, false) AS anomaly_spike
FROM d
