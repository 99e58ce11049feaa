-- Rule-based failure score: weighted age, service gap and stresses, clipped, UPS battery penalty, 4 dp.
WITH l AS (
  SELECT *, round_even((DATE '2027-01-01' - install_date) / 365e0 * 100e0, 0) / 100e0 AS age,
         CAST(DATE '2027-01-01' - last_maintenance_date AS DOUBLE) AS days
  FROM fleet_assets),
r AS (
  SELECT *, 0.35e0 * age / 10e0 + 0.25e0 * days / 400e0 + 0.25e0 * thermal_stress + 0.15e0 * load_stress AS raw FROM l),
c AS (
  SELECT *, CASE WHEN raw IS NULL THEN NULL ELSE least(greatest(raw, 0e0), 1e0) END AS s FROM r),
p AS (
  SELECT *, CASE WHEN device_type = 'UPS' AND battery_age_yrs > 3.5e0 AND s IS NOT NULL THEN least(s + 0.2e0, 1e0) ELSE s END AS sp FROM c)
SELECT asset_id, round_even(sp * 10000e0, 0) / 10000e0 AS heuristic_score FROM p
