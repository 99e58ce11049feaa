-- Per-asset ticket counts, P1 and open counts, resolution time, recurrence, reopen share and freshest change.
WITH p AS (
  SELECT *, lag(open_time) OVER (PARTITION BY asset_id ORDER BY open_time, ticket_id) AS prev FROM service_tickets),
r AS (
  SELECT *, sum(CASE WHEN prev IS NOT NULL AND open_time < prev + INTERVAL 30 DAY THEN 1 ELSE 0 END)
              OVER (PARTITION BY asset_id ORDER BY open_time, ticket_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rec,
         CASE WHEN isfinite(resolution_time_hrs) OR isinf(resolution_time_hrs) THEN resolution_time_hrs END AS hrs
  FROM p)
SELECT asset_id,
       count(*) AS ticket_count,
       count(*) FILTER (WHERE priority = 'P1 - Critical') AS ticket_p1_count,
       count(*) FILTER (WHERE status IN ('Open', 'In Progress')) AS ticket_unresolved,
       round_even(CAST(sum(CAST(hrs AS DECIMAL(38,6))) * 100 AS DOUBLE) / count(hrs), 0) / 100e0 AS avg_resolution_hrs,
       round_even(CAST(sum(CAST(rec AS DECIMAL(38,6))) * 100 AS DOUBLE) / count(rec), 0) / 100e0 AS ticket_recurrence_avg,
       CAST(count(*) FILTER (WHERE reopened) AS DOUBLE) * 100e0 / count(*) AS reopened_pct,
       min(days_since_last_change) AS days_since_last_change
FROM r
GROUP BY asset_id
