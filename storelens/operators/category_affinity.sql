-- Events per customer and catalog category, and their share of the customer's catalog events.
WITH e AS (
  SELECT DISTINCT interaction_id, customer_id, product_id, event_type, event_ts, dwell_time, session_id, category
  FROM event_logs
), c AS (
  SELECT e.customer_id, p.category, count(*) AS events
  FROM e JOIN product_catalog p ON p.product_id = e.product_id
  WHERE e.customer_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT customer_id, category, events, CAST(events AS DOUBLE) / sum(events) OVER (PARTITION BY customer_id) AS share
FROM c
