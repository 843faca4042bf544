-- On-time and late events per UTC hour of event time and type.
WITH d AS (
  SELECT event_ts, replace(lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')), '-', '_') AS event_type, min(ingested_at) AS arrival
  FROM event_logs WHERE event_ts IS NOT NULL
  GROUP BY interaction_id, customer_id, product_id, event_type, event_ts, dwell_time, session_id, category
), w AS (
  SELECT date_trunc('hour', event_ts) AS window_start, event_type, arrival FROM d
)
SELECT window_start, event_type,
       count(*) FILTER (WHERE epoch_us(arrival) <= epoch_us(window_start) + 7200000000) AS events,
       count(*) FILTER (WHERE epoch_us(arrival) > epoch_us(window_start) + 7200000000) AS late_events
FROM w GROUP BY window_start, event_type
