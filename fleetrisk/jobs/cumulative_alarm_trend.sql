-- The daily trend over history plus every landed live alarm (each alarm_id once); live rows take the register's division.
WITH u AS (
  SELECT alarm_id, asset_id, division, "timestamp", NULL::TIMESTAMPTZ AS generated_at FROM device_alarms
  UNION ALL
  SELECT alarm_id, asset_id, NULL, "timestamp", generated_at FROM live_alarm_feed),
d AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY alarm_id ORDER BY generated_at NULLS FIRST) = 1),
r AS (
  SELECT CASE WHEN d.generated_at IS NULL THEN d.division ELSE f.division END AS division, d."timestamp"
  FROM d LEFT JOIN fleet_assets f USING (asset_id)),
a AS (SELECT * FROM r WHERE division IS NOT NULL),
l AS (SELECT division, max("timestamp") AS latest FROM a GROUP BY division),
k AS (SELECT a.division, CAST(a."timestamp" AS DATE) AS day FROM a JOIN l USING (division) WHERE a."timestamp" >= l.latest - INTERVAL 30 DAY),
c AS (SELECT division, day, count(*) AS n FROM k GROUP BY division, day),
s AS (SELECT division, min(day) AS first_day, max(day) AS last_day FROM c GROUP BY division),
cal AS (SELECT division, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM s),
t AS (SELECT cal.division, cal.day, CAST(coalesce(c.n, 0) AS BIGINT) AS alarm_count FROM cal LEFT JOIN c USING (division, day))
SELECT division, day, alarm_count, avg(alarm_count) OVER (PARTITION BY division) AS daily_mean FROM t
