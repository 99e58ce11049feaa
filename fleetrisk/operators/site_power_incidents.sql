-- Power alarms of a site at most 60 minutes apart, with the network alarms of that time.
WITH a AS (SELECT DISTINCT alarm_id, asset_id, "timestamp" AS t, event_type FROM device_alarms),
s AS (SELECT a.*, f.division, f.building, f.device_type FROM a JOIN fleet_assets f USING (asset_id) WHERE f.building IS NOT NULL),
p AS (SELECT *, lag(t) OVER (PARTITION BY division, building ORDER BY t, alarm_id) AS before FROM s WHERE device_type = 'UPS' AND event_type IN ('MainsFail', 'OnBattery')),
n AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR t > before + INTERVAL 60 MINUTE) OVER (PARTITION BY division, building ORDER BY t, alarm_id) AS k FROM p),
i AS (SELECT division, building, min(t) AS incident_start, max(t) AS incident_end, count(*) AS power_alarm_count, count(DISTINCT asset_id) AS ups_count FROM n GROUP BY division, building, k),
w AS (SELECT * FROM s WHERE device_type IN ('Router', 'Switch'))
SELECT i.*, count(w.alarm_id) AS network_alarm_count, count(DISTINCT w.asset_id) AS network_device_count, min(w.t) AS first_network_alarm,
       (SELECT count(*) FROM fleet_assets f WHERE f.division = i.division AND f.building = i.building AND f.device_type IN ('Router', 'Switch')) AS site_network_devices
FROM i LEFT JOIN w ON w.division = i.division AND w.building = i.building AND w.t BETWEEN i.incident_start AND i.incident_end + INTERVAL 60 MINUTE
GROUP BY ALL
