-- Alarms of an asset at most 15 minutes apart, as one episode.
WITH a AS (SELECT DISTINCT alarm_id, asset_id, "timestamp" AS t, severity, acknowledged, event_type FROM device_alarms),
g AS (SELECT *, lag(t) OVER (PARTITION BY asset_id ORDER BY t, alarm_id) AS before FROM a),
e AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR t > before + INTERVAL 15 MINUTE) OVER (PARTITION BY asset_id ORDER BY t, alarm_id) AS n FROM g)
SELECT asset_id, min(t) AS episode_start, max(t) AS episode_end, count(*) AS alarm_count,
       count(*) FILTER (WHERE severity = 'Critical') AS critical_count,
       count(*) FILTER (WHERE NOT acknowledged) AS unacknowledged_count,
       count(DISTINCT event_type) AS event_type_count
FROM e GROUP BY asset_id, n
