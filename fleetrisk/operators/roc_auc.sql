-- Exact pairwise AUC of the fleet's probability for will_fail, ties counting one half.
WITH s AS (SELECT min(fail_score) AS mn, max(fail_score) AS mx FROM fleet_assets),
p AS (SELECT will_fail, round_even(CASE WHEN mx = mn THEN 0.05e0 ELSE 0.05e0 + 0.9e0 * (fail_score - mn) / (mx - mn) END * 10000e0, 0) / 10000e0 AS p FROM fleet_assets, s),
pos AS (SELECT p FROM p WHERE will_fail = 1), neg AS (SELECT p FROM p WHERE will_fail = 0),
pairs AS (SELECT sum(CASE WHEN pos.p > neg.p THEN 1e0 WHEN pos.p = neg.p THEN 0.5e0 ELSE 0e0 END) AS wins FROM pos, neg)
SELECT (SELECT count(*) FROM pos) AS positives, (SELECT count(*) FROM neg) AS negatives,
       CASE WHEN (SELECT count(*) FROM pos) = 0 OR (SELECT count(*) FROM neg) = 0 THEN NULL
            ELSE wins / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS auc
FROM pairs
