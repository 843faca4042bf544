-- Sessions with a 30-minute gap over events that first arrive within 24 hours.
WITH d AS (
  SELECT customer_id, product_id, replace(lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')), '-', '_') AS event_type, event_ts, min(ingested_at) AS arrival
  FROM event_logs
  GROUP BY interaction_id, customer_id, product_id, event_type, event_ts, dwell_time, session_id, category
), c AS (
  SELECT * FROM d
  WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL
    AND epoch_us(arrival) - epoch_us(event_ts) <= 86400000000
), g AS (
  SELECT *, CASE WHEN epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER (PARTITION BY customer_id ORDER BY event_ts)
                      <= 1800000000 THEN 0 ELSE 1 END AS new_session
  FROM c
), s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY customer_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT customer_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases, count(DISTINCT product_id) AS distinct_products
FROM s GROUP BY customer_id, sid
