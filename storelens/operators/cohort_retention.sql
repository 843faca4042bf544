-- Registration-month cohorts and the share of each active in each later month.
WITH c AS (
  SELECT customer_id, CAST(date_trunc('month', registration_date) AS DATE) AS cohort_month
  FROM customer_sessions WHERE registration_date IS NOT NULL
), a AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', CAST(event_ts AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS activity_month
  FROM event_logs WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL
), j AS (
  SELECT c.cohort_month, a.activity_month,
         CAST((year(a.activity_month) * 12 + month(a.activity_month)) - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INTEGER) AS months_since
  FROM c JOIN a ON a.customer_id = c.customer_id
), s AS (
  SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1
)
SELECT j.cohort_month, j.activity_month, j.months_since, s.cohort_size, count(*) AS active_customers,
       CAST(count(*) AS DOUBLE) / s.cohort_size AS retention
FROM j JOIN s ON s.cohort_month = j.cohort_month
WHERE j.months_since >= 0
GROUP BY j.cohort_month, j.activity_month, j.months_since, s.cohort_size
