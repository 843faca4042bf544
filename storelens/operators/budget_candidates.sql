-- Offers in a preferred category within 1.5 x budget, first 100 by id per shopper.
WITH cur_s AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY loaded_at DESC) AS rn FROM shopper_records)
  WHERE rn = 1
),
prof AS (
  SELECT customer_id,
         list_sort(list_distinct(list_concat(coalesce(list_filter(list_transform(string_split(regexp_replace(browsing_history, '[''"\[\]]', '', 'g'), ','), lambda i: regexp_replace(i, '^\s+|\s+$', '', 'g')), lambda i: i <> ''), []::VARCHAR[]), coalesce(list_filter(list_transform(string_split(regexp_replace(purchase_history, '[''"\[\]]', '', 'g'), ','), lambda i: regexp_replace(i, '^\s+|\s+$', '', 'g')), lambda i: i <> ''), []::VARCHAR[])))) AS preferences,
         avg_order_value AS budget, season, coalesce(holiday = 'Yes', false) AS holiday, location
  FROM cur_s
),
cur_o AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY loaded_at DESC) AS rn FROM offer_records)
  WHERE rn = 1
),
w AS (SELECT customer_id, budget, unnest(preferences) AS category FROM prof WHERE budget IS NOT NULL),
m AS (
  SELECT w.customer_id, o.product_id, o.category, o.price
  FROM w JOIN cur_o o ON o.category = w.category
  WHERE o.price IS NOT NULL AND o.price <= 1.5 * w.budget
)
SELECT customer_id, product_id, category, price FROM m
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY product_id) <= 100
