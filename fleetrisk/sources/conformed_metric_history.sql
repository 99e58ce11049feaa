-- Every stored daily metric with the declared columns and NaN doubles as NULL.
SELECT asset_id, division, device_type, "date", error_count, warning_count,
       CASE WHEN isfinite(avg_cpu_pct) OR isinf(avg_cpu_pct) THEN avg_cpu_pct END AS avg_cpu_pct,
       CASE WHEN isfinite(avg_mem_pct) OR isinf(avg_mem_pct) THEN avg_mem_pct END AS avg_mem_pct,
       CASE WHEN isfinite(avg_latency_ms) OR isinf(avg_latency_ms) THEN avg_latency_ms END AS avg_latency_ms,
       auth_failure_count, open_change_requests,
       CASE WHEN isfinite(battery_health_pct) OR isinf(battery_health_pct) THEN battery_health_pct END AS battery_health_pct,
       CASE WHEN isfinite(ups_load_pct) OR isinf(ups_load_pct) THEN ups_load_pct END AS ups_load_pct,
       CASE WHEN isfinite(ups_runtime_min) OR isinf(ups_runtime_min) THEN ups_runtime_min END AS ups_runtime_min
FROM device_daily_metrics
