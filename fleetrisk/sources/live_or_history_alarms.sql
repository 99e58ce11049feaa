-- The newest live batch when the feed has rows, otherwise the whole history; never both.
WITH live AS (
  SELECT alarm_id, asset_id, NULL::VARCHAR AS division, device_type, "timestamp", severity, event_type, location, recurrence_count, acknowledged,
         CASE WHEN isfinite(packet_loss_pct) OR isinf(packet_loss_pct) THEN packet_loss_pct END AS packet_loss_pct, generated_at
  FROM live_alarm_feed WHERE generated_at = (SELECT max(generated_at) FROM live_alarm_feed)),
hist AS (
  SELECT alarm_id, asset_id, division, device_type, "timestamp", severity, event_type, location, recurrence_count, acknowledged,
         CASE WHEN isfinite(packet_loss_pct) OR isinf(packet_loss_pct) THEN packet_loss_pct END AS packet_loss_pct, NULL::TIMESTAMPTZ AS generated_at
  FROM device_alarms WHERE NOT EXISTS (SELECT 1 FROM live_alarm_feed))
SELECT * FROM live UNION ALL SELECT * FROM hist
