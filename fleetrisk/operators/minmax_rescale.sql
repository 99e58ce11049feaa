-- fail_score rescaled linearly onto [0.05, 0.95] over the table's least and greatest value.
WITH s AS (SELECT min(fail_score) AS mn, max(fail_score) AS mx FROM fleet_assets)
SELECT asset_id, fail_score,
       CASE WHEN fail_score IS NULL THEN NULL WHEN mx = mn THEN 0.05e0 ELSE 0.05e0 + 0.9e0 * (fail_score - mn) / (mx - mn) END AS scaled
FROM fleet_assets, s
