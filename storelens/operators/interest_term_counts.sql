-- Customers and mentions per parsed interest term, and whether the taxonomy holds it.
WITH t AS (
  SELECT customer_id, unnest(list_filter(list_transform(string_split(regexp_replace(interests, '[''"\[\]]', '', 'g'), ','),
                               lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))), lambda x: x <> '')) AS term
  FROM customer_sessions WHERE interests IS NOT NULL
)
SELECT term, count(DISTINCT customer_id) AS customers, count(*) AS mentions,
       term IN (SELECT keyword FROM taxonomy_keywords WHERE keyword IS NOT NULL) AS in_taxonomy
FROM t GROUP BY term
