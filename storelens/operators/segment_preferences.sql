-- Purchases per stored segment and catalog product, ranked within the segment.
WITH e AS (
  SELECT interaction_id, customer_id, product_id,
         replace(lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')), '-', '_') AS event_type,
         event_ts, dwell_time, session_id, category
  FROM (SELECT DISTINCT interaction_id, customer_id, product_id, event_type, event_ts,
                        dwell_time, session_id, category FROM event_logs)
),
seg AS (
  SELECT customer_id, lower(regexp_replace(segment_tag, '^\s+|\s+$', '', 'g')) AS segment_tag
  FROM customer_segments WHERE segment_tag IS NOT NULL
), c AS (
  SELECT s.segment_tag, e.product_id, count(*) AS purchase_count
  FROM e JOIN product_catalog p ON p.product_id = e.product_id
         JOIN seg s ON s.customer_id = e.customer_id
  WHERE e.event_type = 'purchase' AND e.customer_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT segment_tag, product_id, purchase_count,
       CAST(row_number() OVER (PARTITION BY segment_tag ORDER BY purchase_count DESC, product_id) AS INTEGER) AS rank
FROM c
