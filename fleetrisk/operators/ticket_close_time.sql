-- Planned close time: open time plus the stored resolution hours, truncated to whole seconds.
SELECT ticket_id, open_time,
       open_time + to_seconds(CAST(floor(CAST(resolution_time_hrs AS DECIMAL(20,6)) * 3600) AS BIGINT)) AS close_time
FROM service_tickets
