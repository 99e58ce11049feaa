-- The conformed live-metric table after ingest, with the live spike rule (errors take no part).
SELECT *, coalesce(CASE WHEN isfinite(avg_cpu_pct) OR isinf(avg_cpu_pct) THEN avg_cpu_pct END > 85, false)
          OR coalesce(CASE WHEN isfinite(avg_mem_pct) OR isinf(avg_mem_pct) THEN avg_mem_pct END > 90, false)
          OR coalesce(CASE WHEN isfinite(avg_latency_ms) OR isinf(avg_latency_ms) THEN avg_latency_ms END > 400, false) AS anomaly_spike
FROM live_metric_feed
