-- Primary category of each customer from the fixed interest-term rules.
WITH cust AS (
  SELECT customer_id, coalesce(list_filter(list_transform(string_split(regexp_replace(interests, '[''"\[\]]', '', 'g'), ','),
                   lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))), lambda x: x <> ''), []::VARCHAR[]) AS interests FROM customer_sessions
)
SELECT customer_id, CASE WHEN contains(array_to_string(interests, ' '), 'book') OR contains(array_to_string(interests, ' '), 'fiction') OR contains(array_to_string(interests, ' '), 'novel') OR contains(array_to_string(interests, ' '), 'reading') OR contains(array_to_string(interests, ' '), 'mystery') THEN 'Books'
              WHEN contains(array_to_string(interests, ' '), 'tech') OR contains(array_to_string(interests, ' '), 'gadget') OR contains(array_to_string(interests, ' '), 'electronic') THEN 'Electronics'
              WHEN contains(array_to_string(interests, ' '), 'fashion') OR contains(array_to_string(interests, ' '), 'clothing') OR contains(array_to_string(interests, ' '), 'wear') OR contains(array_to_string(interests, ' '), 'apparel') THEN 'Fashion' END AS primary_category
FROM cust
