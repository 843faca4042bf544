-- Distinct customers per UTC day and funnel stage over events arriving by the next day's end.
WITH c AS (
  SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day, replace(lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')), '-', '_') AS stage, customer_id
  FROM event_logs
  WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL
    AND (ingested_at AT TIME ZONE 'UTC') < CAST(CAST(event_ts AT TIME ZONE 'UTC' AS DATE) + 2 AS TIMESTAMP)
)
SELECT day,
       count(DISTINCT customer_id) FILTER (WHERE stage = 'view') AS viewers,
       count(DISTINCT customer_id) FILTER (WHERE stage = 'click') AS clickers,
       count(DISTINCT customer_id) FILTER (WHERE stage = 'add_to_cart') AS carters,
       count(DISTINCT customer_id) FILTER (WHERE stage = 'purchase') AS buyers
FROM c GROUP BY day
