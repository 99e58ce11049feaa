-- Per-asset UPS summaries from the daily metrics: battery health mean and minimum, load and runtime means (2 dp).
WITH d AS (SELECT * FROM device_daily_metrics QUALIFY row_number() OVER (PARTITION BY asset_id, "date") = 1)
SELECT asset_id,
       round_even(CAST(sum(CAST(battery_health_pct AS DECIMAL(38,6))) * 100 AS DOUBLE) / count(battery_health_pct), 0) / 100e0 AS avg_battery_health,
       round_even(min(battery_health_pct) * 100e0, 0) / 100e0 AS min_battery_health,
       round_even(CAST(sum(CAST(ups_load_pct AS DECIMAL(38,6))) * 100 AS DOUBLE) / count(ups_load_pct), 0) / 100e0 AS avg_ups_load,
       round_even(CAST(sum(CAST(ups_runtime_min AS DECIMAL(38,6))) * 100 AS DOUBLE) / count(ups_runtime_min), 0) / 100e0 AS avg_ups_runtime
FROM d
GROUP BY asset_id
