-- Pairs of products bought by one customer in one session.
WITH i AS (
  SELECT DISTINCT customer_id, session_id, product_id FROM event_logs
  WHERE replace(lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')), '-', '_') = 'purchase'
    AND customer_id IS NOT NULL AND session_id IS NOT NULL AND product_id IN (SELECT product_id FROM product_catalog)
), b AS (SELECT product_id, count(*) AS baskets FROM i GROUP BY product_id)
SELECT x.product_id, y.product_id AS companion_id, count(*) AS baskets_together,
       count(*) / any_value(bx.baskets) AS confidence,
       count(*) * (SELECT CAST(count(*) AS DOUBLE) FROM (SELECT DISTINCT customer_id, session_id FROM i)) / (any_value(bx.baskets) * any_value(b_y.baskets)) AS lift
FROM i x JOIN i y ON x.customer_id = y.customer_id AND x.session_id = y.session_id AND x.product_id <> y.product_id
JOIN b bx ON bx.product_id = x.product_id JOIN b b_y ON b_y.product_id = y.product_id
GROUP BY x.product_id, y.product_id
