-- Due dates of UPS batteries by age and by the line through their health readings.
WITH h AS (SELECT DISTINCT asset_id, date, battery_health_pct AS y FROM device_daily_metrics WHERE isfinite(battery_health_pct) OR isinf(battery_health_pct)),
l AS (SELECT asset_id, regr_slope(y, date - DATE '2027-01-01') AS s, regr_intercept(y, date - DATE '2027-01-01') AS b, count(DISTINCT date) AS n FROM h GROUP BY asset_id),
d AS (
  SELECT a.asset_id, a.division,
         CASE WHEN NOT isfinite(battery_age_yrs) THEN NULL WHEN battery_age_yrs >= 3.5 THEN 0
              ELSE ceil((3.5 - battery_age_yrs::DECIMAL(18, 9)) * 365)::BIGINT END AS by_age,
         CASE WHEN n > 1 THEN s END AS health_slope,
         CASE WHEN n < 2 THEN NULL ELSE (SELECT min(k) FROM range(0, 3651) r(k) WHERE b + s * k < 80 - 0.000001) END AS by_health
  FROM fleet_assets a LEFT JOIN l USING (asset_id) WHERE a.device_type = 'UPS'),
t AS (SELECT *, CASE WHEN by_age <= 3650 THEN DATE '2027-01-01' + by_age::INTEGER END AS age_due_date, DATE '2027-01-01' + by_health::INTEGER AS health_due_date FROM d)
SELECT asset_id, division, age_due_date, health_slope, health_due_date, least(age_due_date, health_due_date) AS due_date FROM t
