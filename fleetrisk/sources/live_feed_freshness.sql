-- When the live alarm feed last received a batch and the whole minutes since 2027-01-01 01:00 UTC.
SELECT max(generated_at) AS last_batch_at,
       CAST(trunc(epoch(TIMESTAMPTZ '2027-01-01 01:00:00+00' - max(generated_at)) / 60) AS BIGINT) AS minutes_since
FROM live_alarm_feed HAVING max(generated_at) IS NOT NULL
