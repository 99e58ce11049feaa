-- One division's live alarms, by membership of their asset in that division of the register.
SELECT * REPLACE (CASE WHEN isfinite(packet_loss_pct) OR isinf(packet_loss_pct) THEN packet_loss_pct END AS packet_loss_pct)
FROM live_alarm_feed WHERE asset_id IN (SELECT asset_id FROM fleet_assets WHERE division = 'Eastmere')
