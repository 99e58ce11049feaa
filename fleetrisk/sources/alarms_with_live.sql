-- History and every landed live alarm, repeats kept, matched by name.
SELECT alarm_id, asset_id, division, device_type, "timestamp", severity, event_type, location, recurrence_count, acknowledged,
       CASE WHEN isfinite(packet_loss_pct) OR isinf(packet_loss_pct) THEN packet_loss_pct END AS packet_loss_pct, NULL::TIMESTAMPTZ AS generated_at
FROM device_alarms
UNION ALL
SELECT alarm_id, asset_id, NULL, device_type, "timestamp", severity, event_type, location, recurrence_count, acknowledged,
       CASE WHEN isfinite(packet_loss_pct) OR isinf(packet_loss_pct) THEN packet_loss_pct END, generated_at
FROM live_alarm_feed
