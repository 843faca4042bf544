-- Items 1..5 of each segmented customer's newest list with product details.
WITH newest AS (
  SELECT * FROM (
    SELECT r.*, row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC, result_id DESC) AS rn
    FROM recommendation_results r) WHERE rn = 1
), seg AS (
  SELECT customer_id, segment_tag, score FROM customer_segments WHERE segment_tag IS NOT NULL
), lists AS (
  SELECT n.customer_id,
         CASE WHEN json_valid(recommendations) AND json_type(recommendations) = 'ARRAY'
              THEN from_json(recommendations, '["VARCHAR"]')[1:5] END AS ids,
         CASE WHEN json_valid(confidence_scores) AND json_type(confidence_scores) = 'ARRAY'
              THEN from_json(confidence_scores, '["DOUBLE"]') END AS sc
  FROM newest n WHERE n.customer_id IN (SELECT customer_id FROM seg)
), items AS (
  SELECT customer_id, sc, unnest(ids) AS product_id, unnest(generate_series(1, len(ids))) AS rank
  FROM lists WHERE ids IS NOT NULL AND len(ids) > 0
)
SELECT i.customer_id, CAST(i.rank AS INTEGER) AS rank, i.product_id,
       CASE WHEN i.rank <= len(i.sc) THEN i.sc[i.rank] END AS confidence,
       p.name, p.price, p.category, s.segment_tag, s.score AS segment_score
FROM items i JOIN product_catalog p ON p.product_id = i.product_id JOIN seg s ON s.customer_id = i.customer_id
