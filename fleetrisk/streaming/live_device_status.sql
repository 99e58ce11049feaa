-- Alarms so far, last alarm and last reading of every device in the live feeds.
WITH a AS (SELECT DISTINCT alarm_id, asset_id, "timestamp" AS t, event_type, severity, acknowledged FROM live_alarm_feed),
s AS (SELECT asset_id, count(*) AS alarm_count, count(*) FILTER (WHERE NOT acknowledged) AS unacknowledged_count FROM a GROUP BY asset_id),
l AS (SELECT DISTINCT ON (asset_id) asset_id, t AS last_alarm_at, event_type AS last_event_type, severity AS last_severity FROM a ORDER BY asset_id, t DESC, alarm_id DESC),
r AS (SELECT DISTINCT ON (asset_id) asset_id, generated_at AS last_reading_at,
             CASE WHEN NOT isnan(avg_cpu_pct) THEN avg_cpu_pct END AS avg_cpu_pct, CASE WHEN NOT isnan(avg_mem_pct) THEN avg_mem_pct END AS avg_mem_pct,
             CASE WHEN NOT isnan(avg_latency_ms) THEN avg_latency_ms END AS avg_latency_ms FROM live_metric_feed ORDER BY asset_id, generated_at DESC)
SELECT asset_id, coalesce(alarm_count, 0) AS alarm_count, coalesce(unacknowledged_count, 0) AS unacknowledged_count, last_alarm_at, last_event_type, last_severity,
       last_reading_at, avg_cpu_pct, avg_mem_pct, avg_latency_ms,
       CASE WHEN last_reading_at IS NOT NULL THEN coalesce(avg_cpu_pct > 85, false) OR coalesce(avg_mem_pct > 90, false) OR coalesce(avg_latency_ms > 400, false) END AS anomaly_spike
FROM s JOIN l USING (asset_id) FULL JOIN r USING (asset_id)
