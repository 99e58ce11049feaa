-- Tickets by the kind of alarm that they name; those without a known alarm in a row of their own.
WITH a AS (SELECT DISTINCT alarm_id, device_type, event_type FROM device_alarms),
t AS (SELECT *, CASE WHEN isfinite(resolution_time_hrs) OR isinf(resolution_time_hrs) THEN resolution_time_hrs END AS hrs FROM service_tickets)
SELECT a.device_type, a.event_type,
       count(DISTINCT a.alarm_id) AS alarm_count,
       count(DISTINCT a.alarm_id) FILTER (WHERE ticket_id IS NOT NULL) AS ticketed_alarm_count,
       CASE WHEN count(a.alarm_id) > 0 THEN 100e0 * count(DISTINCT a.alarm_id) FILTER (WHERE ticket_id IS NOT NULL) / count(DISTINCT a.alarm_id) END AS ticketed_pct,
       count(ticket_id) AS ticket_count,
       count(*) FILTER (WHERE priority = 'P1 - Critical') AS p1_count,
       count(*) FILTER (WHERE reopened) AS reopened_count,
       round_even(CAST(sum(CAST(hrs AS DECIMAL(38,6))) * 100 AS DOUBLE) / count(hrs), 0) / 100e0 AS avg_resolution_hrs
FROM a FULL JOIN t ON a.alarm_id = t.alarm_id
GROUP BY a.device_type, a.event_type
