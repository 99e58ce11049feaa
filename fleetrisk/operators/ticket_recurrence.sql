-- Running count of an asset's tickets opened less than 30 days after its previous ticket.
WITH t AS (
  SELECT ticket_id, asset_id, open_time,
         lag(open_time) OVER (PARTITION BY asset_id ORDER BY open_time, ticket_id) AS prev
  FROM service_tickets)
SELECT ticket_id, asset_id, open_time,
       CAST(sum(CASE WHEN prev IS NOT NULL AND open_time < prev + INTERVAL 30 DAY THEN 1 ELSE 0 END)
            OVER (PARTITION BY asset_id ORDER BY open_time, ticket_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS recurrence_within_30d
FROM t
