-- Days between a customer's purchases in each category, median and last.
WITH d AS (
  SELECT DISTINCT e.customer_id, p.category, CAST(e.event_ts AT TIME ZONE 'UTC' AS DATE) AS day
  FROM event_logs e JOIN product_catalog p ON p.product_id = e.product_id
  WHERE lower(trim(e.event_type)) = 'purchase' AND e.customer_id IS NOT NULL AND e.event_ts IS NOT NULL
), g AS (
  SELECT a.customer_id, a.category, a.day,
         (SELECT CAST(min(a.day - b.day) AS INTEGER) FROM d b
          WHERE b.customer_id = a.customer_id AND b.category = a.category AND b.day < a.day) AS gap
  FROM d a
)
SELECT customer_id, category, count(*) AS purchase_days, max(day) AS last_purchase,
       arg_max(gap, day) AS last_interval, median(gap) AS median_interval
FROM g GROUP BY customer_id, category HAVING count(*) > 1
