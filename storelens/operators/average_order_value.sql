-- Mean total spend over purchasing customers.
WITH e AS (
  SELECT interaction_id, customer_id, product_id,
         replace(lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')), '-', '_') AS event_type,
         event_ts, dwell_time, session_id, category
  FROM (SELECT DISTINCT interaction_id, customer_id, product_id, event_type, event_ts,
                        dwell_time, session_id, category FROM event_logs)
),
rfm AS (
  SELECT e.customer_id, count(*) AS frequency, max(e.event_ts) AS last_purchase,
         CAST(sum(CAST(p.price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_spent,
         CAST(floor((epoch_us(TIMESTAMPTZ '2024-07-01 00:00:00+00') - epoch_us(max(e.event_ts))) / 86400000000.0) AS BIGINT) AS recency
  FROM e JOIN product_catalog p ON p.product_id = e.product_id
  WHERE e.event_type = 'purchase' AND e.customer_id IS NOT NULL AND e.event_ts IS NOT NULL
  GROUP BY e.customer_id
)
SELECT count(*) AS purchasing_customers, coalesce(CAST(avg(total_spent) AS DOUBLE), 0.0) AS aov FROM rfm
