-- Percentage of each segment's recommended customers who purchased anything.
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
r AS (SELECT DISTINCT customer_id FROM recommendation_results),
b AS (SELECT DISTINCT customer_id FROM e WHERE event_type = 'purchase' AND customer_id IS NOT NULL),
c AS (
  SELECT s.segment_tag, count(r.customer_id) AS total_recommendations, count(b.customer_id) AS purchases
  FROM seg s LEFT JOIN r ON r.customer_id = s.customer_id LEFT JOIN b ON b.customer_id = s.customer_id
  GROUP BY s.segment_tag
)
SELECT segment_tag, total_recommendations, purchases,
       CASE WHEN total_recommendations = 0 THEN 0.0
            ELSE CAST(round(CAST(100.0 * purchases / total_recommendations AS DECIMAL(38,12)), 2) AS DOUBLE) END AS conversion_rate
FROM c
