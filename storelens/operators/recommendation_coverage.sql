-- Catalog products per category and how many appear on some customer's newest list.
WITH newest AS (
  SELECT * FROM (
    SELECT r.*, row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC, result_id DESC) AS rn
    FROM recommendation_results r) WHERE rn = 1
), shown AS (
  SELECT DISTINCT product_id FROM (
    SELECT unnest(CASE WHEN json_valid(recommendations) AND json_type(recommendations) = 'ARRAY'
                       THEN from_json(recommendations, '["VARCHAR"]') END) AS product_id FROM newest)
  WHERE product_id IS NOT NULL
)
SELECT p.category, count(*) AS products, count(s.product_id) AS recommended_products,
       CAST(count(s.product_id) AS DOUBLE) / count(*) AS coverage
FROM product_catalog p LEFT JOIN shown s ON s.product_id = p.product_id
GROUP BY p.category
