-- Gapless sequential ALM ids for the distinct live alarms in (timestamp, alarm_id) order.
WITH d AS (SELECT alarm_id, "timestamp" FROM live_alarm_feed QUALIFY row_number() OVER (PARTITION BY alarm_id) = 1),
s AS (SELECT alarm_id, "timestamp", row_number() OVER (ORDER BY "timestamp", alarm_id) AS seq FROM d)
SELECT alarm_id, "timestamp", CAST(seq AS BIGINT) AS seq, 'ALM-' || lpad(CAST(seq AS VARCHAR), CAST(greatest(7, length(CAST(seq AS VARCHAR))) AS INTEGER), '0') AS new_alarm_id FROM s
