-- Age in years (2 dp), days since maintenance and MTBF days (1 dp) as of 2027-01-01.
SELECT asset_id,
       round_even((DATE '2027-01-01' - install_date) / 365e0 * 100e0, 0) / 100e0 AS lifecycle_age_yrs,
       CAST(DATE '2027-01-01' - last_maintenance_date AS BIGINT) AS days_since_maintenance,
       round_even(least(greatest(365e0 / (maintenance_count + 1), 30e0), 730e0) * 10e0, 0) / 10e0 AS mtbf_days
FROM fleet_assets
