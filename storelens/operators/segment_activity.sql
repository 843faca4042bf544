-- Active and purchasing customers and mean purchase price per stored segment.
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
),
pc AS (
  SELECT e.customer_id, count(*) FILTER (WHERE e.event_type = 'purchase') AS np,
         sum(p.price) FILTER (WHERE e.event_type = 'purchase') AS vs,
         count(p.price) FILTER (WHERE e.event_type = 'purchase') AS vn
  FROM e LEFT JOIN product_catalog p ON p.product_id = e.product_id GROUP BY e.customer_id
)
SELECT s.segment_tag, count(pc.customer_id) AS active_customers,
       count(*) FILTER (WHERE pc.np > 0) AS purchasing_customers,
       CASE WHEN coalesce(sum(pc.vn), 0) = 0 THEN 0.0 ELSE sum(pc.vs) / sum(pc.vn) END AS avg_purchase_value
FROM seg s LEFT JOIN pc ON pc.customer_id = s.customer_id GROUP BY s.segment_tag
