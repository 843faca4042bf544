-- Funnel counts per catalog product with events.
WITH e AS (
  SELECT interaction_id, customer_id, product_id,
         replace(lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')), '-', '_') AS event_type,
         event_ts, dwell_time, session_id, category
  FROM (SELECT DISTINCT interaction_id, customer_id, product_id, event_type, event_ts,
                        dwell_time, session_id, category FROM event_logs)
),
c AS (
  SELECT product_id,
         count(*) FILTER (WHERE event_type = 'view') AS views,
         count(*) FILTER (WHERE event_type = 'click') AS clicks,
         count(*) FILTER (WHERE event_type = 'add_to_cart') AS carts,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
         count(DISTINCT customer_id) FILTER (WHERE event_type = 'view') AS unique_viewers
  FROM e WHERE product_id IN (SELECT product_id FROM product_catalog) GROUP BY product_id
)
SELECT product_id, views, clicks, carts, purchases, unique_viewers,
       CASE WHEN views = 0 THEN NULL ELSE CAST(purchases AS DOUBLE) / views END AS view_to_purchase
FROM c
