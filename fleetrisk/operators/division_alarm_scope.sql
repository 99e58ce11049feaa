-- One division's alarm history by the alarms' own division column, repeats kept.
SELECT * REPLACE (CASE WHEN isfinite(packet_loss_pct) OR isinf(packet_loss_pct) THEN packet_loss_pct END AS packet_loss_pct)
FROM device_alarms WHERE division = 'Eastmere'
