-- Ten recommended catalog products with the highest purchaser revenue.
WITH e AS (
  SELECT interaction_id, customer_id, product_id,
         replace(lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')), '-', '_') AS event_type,
         event_ts, dwell_time, session_id, category
  FROM (SELECT DISTINCT interaction_id, customer_id, product_id, event_type, event_ts,
                        dwell_time, session_id, category FROM event_logs)
),
items AS (
  SELECT result_id, customer_id, created_at, unnest(ids) AS product_id,
         CAST(unnest(generate_series(1, len(ids))) AS INTEGER) AS rank
  FROM (SELECT *, CASE WHEN json_valid(recommendations) AND json_type(recommendations) = 'ARRAY'
                       THEN from_json(recommendations, '["VARCHAR"]') END AS ids
        FROM recommendation_results)
  WHERE ids IS NOT NULL AND len(ids) > 0
),
rec AS (SELECT product_id, count(DISTINCT customer_id) AS rc FROM items GROUP BY product_id),
buy AS (SELECT product_id, count(DISTINCT customer_id) AS pc FROM e WHERE event_type = 'purchase' GROUP BY product_id),
s AS (
  SELECT p.product_id, p.name, rec.rc AS recommendation_count, coalesce(buy.pc, 0) AS purchase_count,
         CAST(round(CAST(100.0 * coalesce(buy.pc, 0) / rec.rc AS DECIMAL(38,12)), 2) AS DOUBLE) AS conversion_rate,
         CAST(round(CAST(p.price * coalesce(buy.pc, 0) AS DECIMAL(38,12)), 2) AS DOUBLE) AS total_revenue
  FROM product_catalog p JOIN rec ON rec.product_id = p.product_id LEFT JOIN buy ON buy.product_id = p.product_id
)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, product_id) AS INTEGER) AS rank,
       product_id, name, recommendation_count, purchase_count, conversion_rate, total_revenue
FROM s ORDER BY rank LIMIT 10
