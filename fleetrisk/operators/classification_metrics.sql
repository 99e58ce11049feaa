-- Confusion counts, precision, recall and F1 of the fleet's probability at 0.60 against will_fail.
WITH s AS (SELECT min(fail_score) AS mn, max(fail_score) AS mx FROM fleet_assets),
p AS (SELECT will_fail, round_even(CASE WHEN mx = mn THEN 0.05e0 ELSE 0.05e0 + 0.9e0 * (fail_score - mn) / (mx - mn) END * 10000e0, 0) / 10000e0 AS p FROM fleet_assets, s),
c AS (
  SELECT count(*) FILTER (WHERE p >= 0.6e0 AND will_fail = 1) AS tp, count(*) FILTER (WHERE p >= 0.6e0 AND will_fail <> 1) AS fp,
         count(*) FILTER (WHERE NOT (p >= 0.6e0) AND will_fail = 1) AS fn, count(*) FILTER (WHERE NOT (p >= 0.6e0) AND will_fail <> 1) AS tn
  FROM p),
r AS (SELECT *, coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0) AS precision, coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0) AS recall FROM c)
SELECT *, coalesce(2e0 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM r
