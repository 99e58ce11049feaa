-- Live alarms of registered assets per register division and UTC day, each alarm_id once.
WITH d AS (SELECT * FROM live_alarm_feed QUALIFY row_number() OVER (PARTITION BY alarm_id) = 1)
SELECT f.division, CAST(d."timestamp" AS DATE) AS day, count(*) AS alarm_count
FROM d JOIN fleet_assets f USING (asset_id) GROUP BY f.division, CAST(d."timestamp" AS DATE)
