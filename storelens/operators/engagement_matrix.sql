-- Events per (segment, catalog category), every pair present, zeros included.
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
cnt AS (
  SELECT s.segment_tag, p.category, count(*) AS n
  FROM e JOIN seg s ON s.customer_id = e.customer_id JOIN product_catalog p ON p.product_id = e.product_id
  GROUP BY 1, 2
), g AS (
  SELECT DISTINCT s.segment_tag, p.category FROM seg s CROSS JOIN product_catalog p
)
SELECT g.segment_tag, g.category, coalesce(cnt.n, 0) AS event_count
FROM g LEFT JOIN cnt ON cnt.segment_tag = g.segment_tag AND cnt.category = g.category
