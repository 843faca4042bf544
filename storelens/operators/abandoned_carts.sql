-- Cart events later than the customer's last purchase of the product.
WITH e AS (
  SELECT customer_id, product_id, event_ts,
         replace(lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')), '-', '_') AS event_type
  FROM (SELECT DISTINCT * EXCLUDE (ingested_at) FROM event_logs) WHERE event_ts IS NOT NULL
)
SELECT c.customer_id, c.product_id, count(*) AS cart_events, min(c.event_ts) AS first_cart_ts, max(c.event_ts) AS last_cart_ts, any_value(p.price) AS price
FROM e c JOIN product_catalog p ON p.product_id = c.product_id
WHERE c.event_type = 'add_to_cart' AND c.customer_id IN (SELECT customer_id FROM customer_sessions)
  AND NOT EXISTS (SELECT 1 FROM e b WHERE b.event_type = 'purchase' AND b.customer_id = c.customer_id
                  AND b.product_id = c.product_id AND b.event_ts >= c.event_ts)
GROUP BY c.customer_id, c.product_id
