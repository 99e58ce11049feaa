-- Every stored alarm with the declared columns and NaN packet loss as NULL.
SELECT alarm_id, asset_id, division, device_type, "timestamp", severity, event_type, location, recurrence_count, acknowledged,
       CASE WHEN isfinite(packet_loss_pct) OR isinf(packet_loss_pct) THEN packet_loss_pct END AS packet_loss_pct
FROM device_alarms
