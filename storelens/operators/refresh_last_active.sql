-- Last active date moved up to the customer's latest event day.
WITH l AS (
  SELECT customer_id, max(CAST(event_ts AT TIME ZONE 'UTC' AS DATE)) AS d
  FROM event_logs WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY 1
)
SELECT c.customer_id, c.last_active AS previous_last_active,
       CASE WHEN c.last_active IS NULL THEN l.d
            WHEN l.d IS NULL THEN c.last_active
            ELSE greatest(c.last_active, l.d) END AS last_active
FROM customer_sessions c LEFT JOIN l ON l.customer_id = c.customer_id
