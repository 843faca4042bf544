-- Ten catalog products by purchases, then views, then id.
WITH e AS (
  SELECT interaction_id, customer_id, product_id,
         replace(lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')), '-', '_') AS event_type,
         event_ts, dwell_time, session_id, category
  FROM (SELECT DISTINCT interaction_id, customer_id, product_id, event_type, event_ts,
                        dwell_time, session_id, category FROM event_logs)
),
c AS (
  SELECT product_id, count(*) FILTER (WHERE event_type = 'view') AS views,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
         avg(dwell_time) FILTER (WHERE event_type = 'view') AS avg_view_time
  FROM e GROUP BY product_id
), s AS (
  SELECT p.product_id, p.name, p.category, coalesce(c.views, 0) AS views,
         coalesce(c.purchases, 0) AS purchases, c.avg_view_time
  FROM product_catalog p LEFT JOIN c ON c.product_id = p.product_id
)
SELECT CAST(row_number() OVER (ORDER BY purchases DESC, views DESC, product_id) AS INTEGER) AS rank,
       product_id, name, category, views, purchases, avg_view_time
FROM s ORDER BY rank LIMIT 10
