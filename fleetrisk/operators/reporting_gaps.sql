-- Days without a report, found one by one and joined to runs.
WITH span AS (SELECT min(date) AS first, max(date) AS last FROM device_daily_metrics),
expected AS (
  SELECT asset_id, last, unnest(generate_series(greatest(install_date, first)::TIMESTAMP, last::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day
  FROM fleet_assets, span WHERE install_date <= last),
silent AS (SELECT * FROM expected e WHERE NOT EXISTS (SELECT 1 FROM device_daily_metrics m WHERE m.asset_id = e.asset_id AND m.date = e.day)),
runs AS (SELECT *, day - row_number() OVER (PARTITION BY asset_id ORDER BY day)::INTEGER AS run FROM silent)
SELECT asset_id, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missing_days, max(day) = any_value(last) AS ongoing
FROM runs GROUP BY asset_id, run
