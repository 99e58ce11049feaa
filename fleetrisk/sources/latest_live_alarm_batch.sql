-- The rows of the newest live batch (greatest generated_at), as stored.
SELECT * REPLACE (CASE WHEN isfinite(packet_loss_pct) OR isinf(packet_loss_pct) THEN packet_loss_pct END AS packet_loss_pct)
FROM live_alarm_feed WHERE generated_at = (SELECT max(generated_at) FROM live_alarm_feed)
