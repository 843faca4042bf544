-- Min-max normalised RFM measures and their weighted total.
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
s AS (
  SELECT min(recency) AS r0, max(recency) AS r1, min(frequency) AS f0, max(frequency) AS f1,
         min(CAST(total_spent AS DOUBLE)) AS m0, max(CAST(total_spent AS DOUBLE)) AS m1 FROM rfm
), n AS (
  SELECT customer_id,
         CASE WHEN r1 = r0 THEN 0.0 ELSE CAST(recency - r0 AS DOUBLE) / CAST(r1 - r0 AS DOUBLE) END AS recency_norm,
         CASE WHEN f1 = f0 THEN 0.0 ELSE CAST(frequency - f0 AS DOUBLE) / CAST(f1 - f0 AS DOUBLE) END AS frequency_norm,
         CASE WHEN m1 = m0 THEN 0.0 ELSE (CAST(total_spent AS DOUBLE) - m0) / (m1 - m0) END AS monetary_norm
  FROM rfm, s
), scores AS (
  SELECT *, 0.3 * (1.0 - recency_norm) + 0.3 * frequency_norm + 0.4 * monetary_norm AS total_score FROM n
)
SELECT customer_id, recency_norm, frequency_norm, monetary_norm, total_score FROM scores
