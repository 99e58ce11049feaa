-- Readings by the number of days until the device's next critical ticket.
WITH m AS (SELECT DISTINCT ON (asset_id, date) * FROM device_daily_metrics),
a AS (SELECT asset_id, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS date, count(DISTINCT alarm_id) AS n FROM device_alarms GROUP BY ALL),
p AS (SELECT asset_id, CAST(open_time AT TIME ZONE 'UTC' AS DATE) AS day FROM service_tickets WHERE priority = 'P1 - Critical'),
r AS (
  SELECT m.device_type, m.asset_id, m.date, a.n,
         (SELECT min(p.day) FROM p WHERE p.asset_id = m.asset_id AND p.day > m.date) - m.date AS ahead,
         CASE WHEN isfinite(avg_cpu_pct) THEN avg_cpu_pct END AS cpu, CASE WHEN isfinite(avg_mem_pct) THEN avg_mem_pct END AS mem,
         CASE WHEN isfinite(avg_latency_ms) THEN avg_latency_ms END AS latency, error_count AS errors
  FROM m LEFT JOIN a USING (asset_id, date))
SELECT device_type, CASE WHEN ahead <= 30 THEN ahead END AS days_before, count(*) AS device_days,
       avg(cpu) AS avg_cpu, avg(mem) AS avg_mem, avg(latency) AS avg_latency, avg(errors) AS avg_errors,
       100.0 * count(*) FILTER (WHERE cpu > 85 OR mem > 90 OR latency > 400 OR errors > 10) / count(*) AS spike_pct,
       coalesce(sum(n), 0)::DOUBLE / count(*) AS alarms_per_day
FROM r GROUP BY ALL
