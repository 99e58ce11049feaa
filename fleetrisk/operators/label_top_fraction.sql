-- Assets at or above the linearly interpolated 90th percentile of fail_score.
WITH v AS (SELECT fail_score AS x, row_number() OVER (ORDER BY fail_score) - 1 AS i FROM fleet_assets WHERE fail_score IS NOT NULL),
n AS (SELECT count(*) AS n FROM v),
h AS (SELECT (n - 1) * 0.9e0 AS h, floor((n - 1) * 0.9e0) AS f FROM n),
t AS (
  SELECT CASE WHEN h.h - h.f = 0 THEN a.x ELSE a.x + (h.h - h.f) * (b.x - a.x) END AS threshold
  FROM h JOIN v a ON a.i = h.f LEFT JOIN v b ON b.i = h.f + 1)
SELECT asset_id, fail_score, threshold, CAST(CASE WHEN fail_score >= threshold THEN 1 ELSE 0 END AS BIGINT) AS top_label
FROM fleet_assets, t
