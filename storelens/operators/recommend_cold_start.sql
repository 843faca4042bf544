-- Segment best sellers, else most popular products, for customers without events.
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
prefs AS (
  SELECT segment_tag, product_id,
         row_number() OVER (PARTITION BY segment_tag ORDER BY purchase_count DESC, product_id) AS rank
  FROM (
    SELECT s.segment_tag, e.product_id, count(*) AS purchase_count
    FROM e JOIN product_catalog p ON p.product_id = e.product_id JOIN seg s ON s.customer_id = e.customer_id
    WHERE e.event_type = 'purchase' AND e.customer_id IS NOT NULL
    GROUP BY 1, 2)
),
cold AS (
  SELECT c.customer_id, s.segment_tag
  FROM customer_sessions c LEFT JOIN seg s ON s.customer_id = c.customer_id
  WHERE c.customer_id NOT IN (SELECT customer_id FROM e WHERE customer_id IS NOT NULL)
), pop AS (
  SELECT product_id, row_number() OVER (ORDER BY popularity DESC NULLS LAST, product_id) AS rank
  FROM product_catalog QUALIFY rank <= 5
), cold_recs AS (
  SELECT c.customer_id, CAST(p.rank AS INTEGER) AS rank, p.product_id, CAST(0.5 AS DOUBLE) AS score
  FROM cold c JOIN prefs p ON p.segment_tag = c.segment_tag WHERE p.rank <= 5
  UNION ALL
  SELECT c.customer_id, CAST(p.rank AS INTEGER) AS rank, p.product_id, CAST(0.5 AS DOUBLE) AS score
  FROM cold c CROSS JOIN pop p
  WHERE c.segment_tag IS NULL OR c.segment_tag NOT IN (SELECT segment_tag FROM prefs WHERE rank <= 5)
)
SELECT * FROM cold_recs
