-- Missing buildings filled from the asset number mod 5 over a fixed rotation of five names.
WITH n AS (
  SELECT asset_id, building, TRY_CAST(regexp_extract(asset_id, '-([^-]*)$', 1) AS BIGINT) AS num FROM fleet_assets)
SELECT asset_id,
       CASE WHEN building IS NOT NULL THEN building
            ELSE ['Server-01', 'IT-Building', 'Admin-Block', 'Operations-01', 'Comm-Center'][((num % 5) + 5) % 5 + 1] END AS building,
       building IS NULL AND num IS NOT NULL AS building_defaulted
FROM n
