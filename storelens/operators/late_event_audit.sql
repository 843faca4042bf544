-- Arrival delays of raw log rows per UTC day of arrival.
SELECT CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS rows,
       count(*) FILTER (WHERE event_ts IS NULL) AS rows_without_event_ts,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(event_ts) > 3600000000) AS late_rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(event_ts) > 86400000000) AS very_late_rows,
       CAST(max(floor((epoch_us(ingested_at) - epoch_us(event_ts)) / 1000000.0)) AS BIGINT) AS max_lag_seconds
FROM event_logs
GROUP BY 1
