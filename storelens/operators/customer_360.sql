-- One wide row per customer.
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
),
act AS (
  SELECT customer_id, count(*) AS event_count, max(event_ts) AS last_event_ts
  FROM e WHERE customer_id IS NOT NULL GROUP BY customer_id
), newest AS (
  SELECT customer_id, recommendations FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC, result_id DESC) AS rn
    FROM recommendation_results) WHERE rn = 1
)
SELECT c.customer_id, c.age, c.gender, c.location, coalesce(list_filter(list_transform(string_split(regexp_replace(c.interests, '[''"\[\]]', '', 'g'), ','), lambda i: lower(regexp_replace(i, '^\s+|\s+$', '', 'g'))), lambda i: i <> ''), []::VARCHAR[]) AS interests,
       lower(regexp_replace(s.segment_tag, '^\s+|\s+$', '', 'g')) AS segment_tag, s.score AS segment_score,
       r.frequency, r.total_spent, r.recency, coalesce(a.event_count, 0) AS event_count, a.last_event_ts,
       CASE WHEN json_valid(n.recommendations) AND json_type(n.recommendations) = 'ARRAY'
            THEN from_json(n.recommendations, '["VARCHAR"]') END AS latest_recommendations
FROM customer_sessions c
LEFT JOIN customer_segments s ON s.customer_id = c.customer_id
LEFT JOIN rfm r ON r.customer_id = c.customer_id
LEFT JOIN act a ON a.customer_id = c.customer_id
LEFT JOIN newest n ON n.customer_id = c.customer_id
