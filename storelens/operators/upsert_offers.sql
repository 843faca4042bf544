-- Newest load's row per offer.
WITH cur_o AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY loaded_at DESC) AS rn FROM offer_records)
  WHERE rn = 1
)
SELECT * FROM cur_o
