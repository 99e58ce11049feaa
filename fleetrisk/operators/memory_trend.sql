-- Memory now minus memory six reported rows earlier per device (2 dp), 0 for the first six rows.
WITH d AS (SELECT * FROM device_daily_metrics QUALIFY row_number() OVER (PARTITION BY asset_id, "date") = 1),
w AS (
  SELECT asset_id, "date", avg_mem_pct,
         lag(avg_mem_pct, 6) OVER (PARTITION BY asset_id ORDER BY "date") AS earlier,
         row_number() OVER (PARTITION BY asset_id ORDER BY "date") AS rn
  FROM d)
SELECT asset_id, "date",
       CASE WHEN rn <= 6 THEN 0e0 ELSE round_even((avg_mem_pct - earlier) * 100e0, 0) / 100e0 END AS memory_pressure_trend
FROM w
