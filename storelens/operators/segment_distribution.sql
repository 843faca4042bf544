-- Customers per normalised stored segment and their share, to one decimal.
WITH seg AS (
  SELECT lower(regexp_replace(segment_tag, '^\s+|\s+$', '', 'g')) AS segment_tag FROM customer_segments
), c AS (
  SELECT segment_tag, count(*) AS customer_count FROM seg WHERE segment_tag IS NOT NULL GROUP BY 1
)
SELECT segment_tag, customer_count,
       CAST(round(CAST(100.0 * customer_count / (SELECT sum(customer_count) FROM c) AS DECIMAL(38,12)), 1) AS DOUBLE) AS percentage
FROM c
