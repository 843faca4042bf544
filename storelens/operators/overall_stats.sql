-- Headline figures over events of known customers.
WITH e AS (
  SELECT interaction_id, customer_id, product_id,
         replace(lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')), '-', '_') AS event_type,
         event_ts, dwell_time, session_id, category
  FROM (SELECT DISTINCT interaction_id, customer_id, product_id, event_type, event_ts,
                        dwell_time, session_id, category FROM event_logs)
),
k AS (SELECT * FROM e WHERE customer_id IN (SELECT customer_id FROM customer_sessions))
SELECT (SELECT count(*) FROM customer_sessions) AS total_customers,
       (SELECT count(DISTINCT customer_id) FROM k WHERE event_type = 'purchase') AS purchasing_customers,
       (SELECT count(*) FROM k WHERE event_type = 'purchase') AS total_purchases,
       (SELECT count(*) FROM k WHERE event_type = 'view') AS total_views,
       (SELECT CAST(round(CAST(avg(dwell_time) AS DECIMAL(38,12)), 2) AS DOUBLE) FROM k WHERE event_type = 'view') AS avg_view_time
