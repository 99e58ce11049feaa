-- Per-asset alarm counts, 30-day count (one cut for the whole table), recurrence, unacknowledged share, packet loss.
WITH a AS (
  SELECT * REPLACE (CASE WHEN isfinite(packet_loss_pct) OR isinf(packet_loss_pct) THEN packet_loss_pct END AS packet_loss_pct)
  FROM device_alarms QUALIFY row_number() OVER (PARTITION BY alarm_id) = 1),
c AS (SELECT max("timestamp") - INTERVAL 30 DAY AS cut FROM a)
SELECT asset_id,
       count(*) AS alarm_count_total,
       count(*) FILTER (WHERE severity = 'Critical') AS alarm_count_critical,
       count(*) FILTER (WHERE "timestamp" >= cut) AS alarm_count_30d,
       round_even(CAST(sum(CAST(recurrence_count AS DECIMAL(38,6))) * 100 AS DOUBLE) / count(recurrence_count), 0) / 100e0 AS alarm_recurrence_avg,
       CAST(count(*) FILTER (WHERE NOT acknowledged) AS DOUBLE) * 100e0 / count(*) AS alarm_unacknowledged_pct,
       round_even(CAST(sum(CAST(packet_loss_pct AS DECIMAL(38,6))) * 100 AS DOUBLE) / count(packet_loss_pct), 0) / 100e0 AS avg_packet_loss_pct
FROM a, c
GROUP BY asset_id
