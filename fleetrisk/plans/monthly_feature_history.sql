-- Every month start joined with all that came before it.
WITH c AS (SELECT CAST(unnest(generate_series(DATE '2025-02-01', DATE '2027-01-01', INTERVAL 1 MONTH)) AS DATE) AS cutoff),
g AS (SELECT cutoff, CAST(cutoff AS TIMESTAMPTZ) AS start_at, asset_id, install_date FROM c, fleet_assets WHERE install_date < cutoff),
a AS (SELECT DISTINCT alarm_id, asset_id, "timestamp" AS t, severity, recurrence_count AS rec,
             CASE WHEN isfinite(packet_loss_pct) OR isinf(packet_loss_pct) THEN packet_loss_pct END AS loss FROM device_alarms),
fa AS (SELECT cutoff, asset_id, count(*) AS n, count(*) FILTER (WHERE severity = 'Critical') AS crit, count(*) FILTER (WHERE t >= start_at - INTERVAL 30 DAY) AS recent,
              round_even(CAST(sum(CAST(rec AS DECIMAL(38,6))) * 100 AS DOUBLE) / count(rec), 0) / 100e0 AS rec,
              round_even(CAST(sum(CAST(loss AS DECIMAL(38,6))) * 100 AS DOUBLE) / count(loss), 0) / 100e0 AS loss
       FROM g JOIN a USING (asset_id) WHERE t < start_at GROUP BY ALL),
p AS (SELECT *, lag(open_time) OVER (PARTITION BY asset_id ORDER BY open_time, ticket_id) AS prev FROM service_tickets),
r AS (SELECT *, sum(CASE WHEN open_time < prev + INTERVAL 30 DAY THEN 1 ELSE 0 END)
               OVER (PARTITION BY asset_id ORDER BY open_time, ticket_id ROWS UNBOUNDED PRECEDING) AS rec FROM p),
ft AS (SELECT cutoff, asset_id, count(*) AS n, count(*) FILTER (WHERE priority = 'P1 - Critical') AS p1,
              round_even(CAST(sum(CAST(rec AS DECIMAL(38,6))) * 100 AS DOUBLE) / count(rec), 0) / 100e0 AS rec
       FROM g JOIN r USING (asset_id) WHERE open_time < start_at GROUP BY ALL),
nx AS (SELECT cutoff, asset_id, count(*) AS n FROM g JOIN r USING (asset_id)
       WHERE priority = 'P1 - Critical' AND open_time >= start_at AND open_time < start_at + INTERVAL 30 DAY GROUP BY ALL),
d AS (SELECT * REPLACE (CASE WHEN isfinite(avg_cpu_pct) OR isinf(avg_cpu_pct) THEN avg_cpu_pct END AS avg_cpu_pct,
                        CASE WHEN isfinite(avg_latency_ms) OR isinf(avg_latency_ms) THEN avg_latency_ms END AS avg_latency_ms)
      FROM device_daily_metrics QUALIFY row_number() OVER (PARTITION BY asset_id, "date") = 1),
w AS (SELECT *, coalesce(avg_cpu_pct > 85, false) OR coalesce(avg_mem_pct > 90, false) OR coalesce(avg_latency_ms > 400, false) OR coalesce(error_count > 10, false) AS spike,
             CASE WHEN row_number() OVER (PARTITION BY asset_id ORDER BY "date") <= 6 THEN 0e0
                  ELSE round_even((avg_mem_pct - lag(avg_mem_pct, 6) OVER (PARTITION BY asset_id ORDER BY "date")) * 100e0, 0) / 100e0 END AS trend FROM d),
fm AS (SELECT cutoff, asset_id, count(*) FILTER (WHERE spike) AS spikes, sum(error_count) AS errors, sum(warning_count) AS warnings, sum(auth_failure_count) AS auth,
              round_even(CAST(sum(CAST(avg_cpu_pct AS DECIMAL(38,6))) * 100 AS DOUBLE) / count(avg_cpu_pct), 0) / 100e0 AS cpu,
              round_even(CAST(sum(CAST(avg_mem_pct AS DECIMAL(38,6))) * 100 AS DOUBLE) / count(avg_mem_pct), 0) / 100e0 AS mem,
              round_even(CAST(sum(CAST(avg_latency_ms AS DECIMAL(38,6))) * 10 AS DOUBLE) / count(avg_latency_ms), 0) / 10e0 AS latency,
              round_even(CAST(sum(CAST(trend AS DECIMAL(38,6))) * 100 AS DOUBLE) / count(trend), 0) / 100e0 AS trend
       FROM g JOIN w USING (asset_id) WHERE "date" < cutoff GROUP BY ALL)
SELECT g.cutoff, g.asset_id, round_even((g.cutoff - install_date) / 365e0 * 100e0, 0) / 100e0 AS lifecycle_age_yrs,
       coalesce(fa.n, 0) AS alarm_count_total, coalesce(fa.crit, 0) AS alarm_count_critical, coalesce(fa.recent, 0) AS alarm_count_30d,
       coalesce(fa.rec, 0) AS alarm_recurrence_avg, coalesce(fa.loss, 0) AS avg_packet_loss_pct,
       coalesce(ft.n, 0) AS ticket_count, coalesce(ft.p1, 0) AS ticket_p1_count, coalesce(ft.rec, 0) AS ticket_recurrence_avg,
       coalesce(spikes, 0) AS log_anomaly_days, coalesce(errors, 0) AS log_error_total, coalesce(warnings, 0) AS log_warning_total,
       coalesce(cpu, 0) AS avg_cpu, coalesce(mem, 0) AS avg_mem, coalesce(latency, 0) AS avg_latency, coalesce(auth, 0) AS auth_failures_total,
       coalesce(trend, 0) AS memory_pressure_trend,
       CASE WHEN g.cutoff + 30 <= DATE '2027-01-01' THEN coalesce(nx.n, 0) END AS p1_next_30d
FROM g LEFT JOIN fa USING (cutoff, asset_id) LEFT JOIN ft USING (cutoff, asset_id) LEFT JOIN nx USING (cutoff, asset_id) LEFT JOIN fm USING (cutoff, asset_id)
