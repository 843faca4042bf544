-- Ten most cosine-similar other catalog products per catalog product.
WITH vec AS (
  SELECT product_id, CAST(embedding AS DOUBLE[]) AS v,
         sqrt(list_sum(list_transform(CAST(embedding AS DOUBLE[]), lambda x: x * x))) AS nrm
  FROM product_embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL)) = 0
    AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
cat AS (SELECT * FROM vec WHERE product_id IN (SELECT product_id FROM product_catalog)),
pairs AS (
  SELECT a.product_id, b.product_id AS similar_product_id,
         round(list_dot_product(a.v, b.v) / (a.nrm * b.nrm), 9) AS cosine
  FROM cat a JOIN cat b ON a.product_id <> b.product_id
)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY cosine DESC, similar_product_id) AS INTEGER) AS rank,
       similar_product_id, cosine
FROM pairs QUALIFY rank <= 10
