-- Live alarms with the register's division, device type and failure label; defaults for unregistered assets.
SELECT l.* REPLACE (CASE WHEN isfinite(l.packet_loss_pct) OR isinf(l.packet_loss_pct) THEN l.packet_loss_pct END AS packet_loss_pct),
       CASE WHEN f.asset_id IS NULL THEN 'Northgate' ELSE f.division END AS division,
       CASE WHEN f.asset_id IS NULL THEN 'Router' ELSE f.device_type END AS asset_device_type,
       CAST(CASE WHEN f.asset_id IS NULL THEN 0 ELSE f.will_fail END AS BIGINT) AS will_fail
FROM live_alarm_feed l LEFT JOIN fleet_assets f USING (asset_id)
