-- The conformed live-alarm table after ingest: each distinct alarm once, with its batch date.
SELECT * REPLACE (CASE WHEN isfinite(packet_loss_pct) OR isinf(packet_loss_pct) THEN packet_loss_pct END AS packet_loss_pct),
       CAST(generated_at AS DATE) AS batch_date
FROM live_alarm_feed QUALIFY row_number() OVER (PARTITION BY alarm_id) = 1
