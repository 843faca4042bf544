-- Current shopper profiles.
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
)
SELECT * FROM prof
