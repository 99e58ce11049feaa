-- Outside scores against the critical tickets that followed; auc over all pairs.
WITH s AS (SELECT DISTINCT * FROM external_risk_scores WHERE asset_id IN (SELECT asset_id FROM fleet_assets)),
v AS (SELECT *, coalesce(isfinite(failure_probability), false) AS valid,
             coalesce(scored_at + INTERVAL 30 DAY <= (SELECT max(open_time) FROM service_tickets), false) AS past FROM s),
j AS (SELECT score_source, failure_probability AS p, EXISTS (
        SELECT 1 FROM service_tickets t WHERE t.asset_id = v.asset_id AND t.priority = 'P1 - Critical'
        AND t.open_time > v.scored_at AND t.open_time <= v.scored_at + INTERVAL 30 DAY) AS hit FROM v WHERE valid AND past),
pairs AS (SELECT a.score_source, avg(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS auc
          FROM j a JOIN j b ON a.score_source = b.score_source AND a.hit AND NOT b.hit GROUP BY a.score_source),
q AS (SELECT score_source, count(*) AS n, count(*) FILTER (WHERE hit) AS pos, count(*) FILTER (WHERE p >= 0.6) AS flagged,
             count(*) FILTER (WHERE hit AND p >= 0.6) AS tp FROM j GROUP BY score_source),
c AS (SELECT score_source, count(*) FILTER (WHERE NOT valid) AS invalid_count, count(*) FILTER (WHERE valid AND NOT past) AS pending_count FROM v GROUP BY score_source)
SELECT score_source, invalid_count, pending_count, coalesce(n, 0) AS judged_count, coalesce(pos, 0) AS positive_count, auc,
       CASE WHEN flagged > 0 THEN tp / flagged ELSE 0 END AS "precision", CASE WHEN pos > 0 THEN tp / pos ELSE 0 END AS recall
FROM c LEFT JOIN q USING (score_source) LEFT JOIN pairs USING (score_source)
