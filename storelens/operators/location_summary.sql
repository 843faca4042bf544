-- Ten locations with most customers, event-weighted mean age and purchasers.
WITH e AS (
  SELECT interaction_id, customer_id, product_id,
         replace(lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')), '-', '_') AS event_type,
         event_ts, dwell_time, session_id, category
  FROM (SELECT DISTINCT interaction_id, customer_id, product_id, event_type, event_ts,
                        dwell_time, session_id, category FROM event_logs)
),
n AS (
  SELECT customer_id, count(*) AS n_events, count(*) FILTER (WHERE event_type = 'purchase') AS n_purchases
  FROM e GROUP BY customer_id
), p AS (
  SELECT c.location, c.age, greatest(coalesce(n.n_events, 0), 1) AS w, coalesce(n.n_purchases, 0) AS np
  FROM customer_sessions c LEFT JOIN n ON n.customer_id = c.customer_id
  WHERE c.location IS NOT NULL
), l AS (
  SELECT location, count(*) AS customer_count,
         CAST(round(CAST(CAST(sum(age * w) FILTER (WHERE age IS NOT NULL) AS DOUBLE)
                         / sum(w) FILTER (WHERE age IS NOT NULL) AS DECIMAL(38,12)), 0) AS BIGINT) AS avg_age,
         count(*) FILTER (WHERE np > 0) AS purchasing_customers
  FROM p GROUP BY location
)
SELECT CAST(row_number() OVER (ORDER BY customer_count DESC, location) AS INTEGER) AS rank,
       location, customer_count, avg_age, purchasing_customers
FROM l ORDER BY rank LIMIT 10
