-- Weight of each customer-product pair in last-type and summed modes.
WITH e AS (
  SELECT interaction_id, customer_id, product_id,
         replace(lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')), '-', '_') AS event_type,
         event_ts, dwell_time, session_id, category
  FROM (SELECT DISTINCT interaction_id, customer_id, product_id, event_type, event_ts,
                        dwell_time, session_id, category FROM event_logs)
),
typ AS (
  SELECT customer_id, product_id, event_type, count(*) AS n,
         count(*) * CASE event_type WHEN 'click' THEN 1.0 WHEN 'add_to_cart' THEN 2.0
                                    WHEN 'purchase' THEN 3.0 ELSE 1.0 END AS c
  FROM e WHERE customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT customer_id, product_id, CAST(arg_max(c, event_type) AS DOUBLE) AS weight_last_type,
       CAST(sum(c) AS DOUBLE) AS weight_sum, CAST(sum(n) AS BIGINT) AS event_count
FROM typ GROUP BY customer_id, product_id
