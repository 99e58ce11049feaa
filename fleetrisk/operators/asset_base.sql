-- Register columns the features need, with criticality and device-type scores.
SELECT asset_id, division, device_type,
       round_even((DATE '2027-01-01' - install_date) / 365e0 * 100e0, 0) / 100e0 AS lifecycle_age_yrs,
       CAST(DATE '2027-01-01' - last_maintenance_date AS BIGINT) AS days_since_maintenance,
       maintenance_count, criticality, will_fail,
       round_even(least(greatest(365e0 / (maintenance_count + 1), 30e0), 730e0) * 10e0, 0) / 10e0 AS mtbf_days,
       failure_history_count,
       CASE WHEN isfinite(battery_health_pct) OR isinf(battery_health_pct) THEN battery_health_pct END AS battery_health_pct,
       CASE WHEN isfinite(battery_age_yrs) OR isinf(battery_age_yrs) THEN battery_age_yrs END AS battery_age_yrs,
       CASE WHEN isfinite(ups_load_pct) OR isinf(ups_load_pct) THEN ups_load_pct END AS ups_load_pct,
       CASE WHEN isfinite(ups_runtime_min) OR isinf(ups_runtime_min) THEN ups_runtime_min END AS ups_runtime_min,
       CASE WHEN isfinite(fail_score) OR isinf(fail_score) THEN fail_score END AS fail_score,
       CAST(CASE criticality WHEN 'Critical' THEN 4 WHEN 'High' THEN 3 WHEN 'Medium' THEN 2 WHEN 'Low' THEN 1 END AS BIGINT) AS criticality_score,
       CAST(CASE device_type WHEN 'Router' THEN 3 WHEN 'Switch' THEN 2 WHEN 'UPS' THEN 1 END AS BIGINT) AS device_type_score
FROM fleet_assets
