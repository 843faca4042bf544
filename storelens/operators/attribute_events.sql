-- History items with the customer's strictly later events on the same product.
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
attributed AS (
  SELECT i.result_id, i.rank, i.customer_id, i.product_id, i.created_at,
         x.interaction_id, x.event_type, x.event_ts
  FROM items i LEFT JOIN e x
    ON x.customer_id = i.customer_id AND x.product_id = i.product_id AND x.event_ts > i.created_at
)
SELECT * FROM attributed
