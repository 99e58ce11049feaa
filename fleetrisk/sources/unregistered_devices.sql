-- Devices named by any table but missing from the register.
WITH seen AS (
  SELECT asset_id, "timestamp" AS seen_at, 1 AS source FROM device_alarms
  UNION ALL SELECT asset_id, open_time, 2 FROM service_tickets
  UNION ALL SELECT asset_id, CAST("date" AS TIMESTAMPTZ), 3 FROM device_daily_metrics
  UNION ALL SELECT asset_id, "timestamp", 4 FROM live_alarm_feed
  UNION ALL SELECT asset_id, generated_at, 5 FROM live_metric_feed
  UNION ALL SELECT asset_id, scored_at, 6 FROM external_risk_scores)
SELECT asset_id,
       count(*) FILTER (WHERE source = 1) AS alarm_rows,
       count(*) FILTER (WHERE source = 2) AS ticket_rows,
       count(*) FILTER (WHERE source = 3) AS metric_rows,
       count(*) FILTER (WHERE source = 4) AS live_alarm_rows,
       count(*) FILTER (WHERE source = 5) AS live_metric_rows,
       count(*) FILTER (WHERE source = 6) AS score_rows,
       min(seen_at) AS first_seen, max(seen_at) AS last_seen
FROM seen WHERE asset_id NOT IN (SELECT asset_id FROM fleet_assets)
GROUP BY asset_id
