-- Newest load's row per shopper.
WITH cur_s AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY loaded_at DESC) AS rn FROM shopper_records)
  WHERE rn = 1
)
SELECT * FROM cur_s
