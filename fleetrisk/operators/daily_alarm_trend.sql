-- Per division: alarms per UTC day over the 30 days before that division's latest alarm, zero days filled, daily mean.
WITH a AS (SELECT * FROM device_alarms QUALIFY row_number() OVER (PARTITION BY alarm_id) = 1),
l AS (SELECT division, max("timestamp") AS latest FROM a WHERE division IS NOT NULL GROUP BY division),
k AS (SELECT a.division, CAST(a."timestamp" AS DATE) AS day FROM a JOIN l USING (division) WHERE a."timestamp" >= l.latest - INTERVAL 30 DAY),
c AS (SELECT division, day, count(*) AS n FROM k GROUP BY division, day),
s AS (SELECT division, min(day) AS first_day, max(day) AS last_day FROM c GROUP BY division),
cal AS (SELECT division, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM s),
t AS (SELECT cal.division, cal.day, CAST(coalesce(c.n, 0) AS BIGINT) AS alarm_count FROM cal LEFT JOIN c USING (division, day))
SELECT division, day, alarm_count, avg(alarm_count) OVER (PARTITION BY division) AS daily_mean FROM t
