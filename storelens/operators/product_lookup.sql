-- Catalog and current-offer details for every product id in the history lists.
WITH cur_o AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY loaded_at DESC) AS rn FROM offer_records)
  WHERE rn = 1
),
ids AS (
  SELECT DISTINCT product_id FROM (
    SELECT unnest(ids) AS product_id FROM (SELECT CASE WHEN json_valid(recommendations) AND json_type(recommendations) = 'ARRAY'
            THEN from_json(recommendations, '["VARCHAR"]') END AS ids FROM recommendation_results) WHERE ids IS NOT NULL)
  WHERE product_id IS NOT NULL
)
SELECT i.product_id, p.product_id IS NOT NULL AS found, p.name, p.description, p.price, p.category,
       p.popularity, p.stock, o.brand, o.product_rating,
       CASE WHEN o.holiday = 'Yes' THEN true WHEN o.holiday = 'No' THEN false END AS holiday,
       coalesce(list_filter(list_transform(string_split(regexp_replace(o.similar_products, '[''"\[\]]', '', 'g'), ','), lambda i: regexp_replace(i, '^\s+|\s+$', '', 'g')), lambda i: i <> ''), []::VARCHAR[]) AS similar_products
FROM ids i LEFT JOIN product_catalog p ON p.product_id = i.product_id
LEFT JOIN cur_o o ON o.product_id = i.product_id
