-- Distinct customer ids named by tracked events and whether they exist.
WITH r AS (
  SELECT coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS ok, body
  FROM web_requests WHERE endpoint = '/api/track_event'
), s AS (
  SELECT CASE WHEN ok THEN body ELSE '{}' END AS body FROM r
), ids AS (
  SELECT DISTINCT regexp_replace(json_extract_string(body, '$.customer_id'), '^\s+|\s+$', '', 'g') AS customer_id
  FROM s
)
SELECT customer_id, customer_id IN (SELECT customer_id FROM customer_sessions) AS found
FROM ids WHERE customer_id IS NOT NULL AND customer_id <> ''
