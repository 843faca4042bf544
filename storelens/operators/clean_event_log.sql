-- De-duplicated events marked valid or quarantined with the first failing reason.
WITH d AS (
  SELECT interaction_id, customer_id, product_id,
         replace(lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')), '-', '_') AS event_type,
         event_ts, dwell_time, session_id, category, min(ingested_at) AS ingested_at
  FROM event_logs
  GROUP BY interaction_id, customer_id, product_id, event_logs.event_type, event_ts, dwell_time, session_id, category
), r AS (
  SELECT d.*,
         CASE WHEN d.customer_id IS NULL THEN 'no_customer'
              WHEN d.product_id IS NULL THEN 'no_product'
              WHEN d.event_type NOT IN ('view', 'click', 'add_to_cart', 'cart', 'purchase', 'recommendation') THEN 'unknown_type'
              WHEN d.customer_id NOT IN (SELECT customer_id FROM customer_sessions) THEN 'unknown_customer'
              WHEN d.product_id NOT IN (SELECT product_id FROM product_catalog) THEN 'unknown_product'
         END AS reason
  FROM d
)
SELECT interaction_id, customer_id, product_id, event_type, event_ts, dwell_time, session_id, category, ingested_at,
       CASE WHEN reason IS NULL THEN 'valid' ELSE 'quarantined' END AS status, reason
FROM r
