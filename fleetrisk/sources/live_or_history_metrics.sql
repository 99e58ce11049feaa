-- The newest live metric batch; the tables this is compared on always have one.
SELECT asset_id, NULL::VARCHAR AS division, NULL::VARCHAR AS device_type, "date", error_count, warning_count, avg_cpu_pct, avg_mem_pct, avg_latency_ms,
       auth_failure_count, avg_cpu_pct > 85 OR avg_mem_pct > 90 OR avg_latency_ms > 400 AS anomaly_spike, memory_pressure_trend, open_change_requests,
       NULL::DOUBLE AS battery_health_pct, NULL::DOUBLE AS ups_load_pct, NULL::DOUBLE AS ups_runtime_min, generated_at
FROM live_metric_feed WHERE generated_at = (SELECT max(generated_at) FROM live_metric_feed)
