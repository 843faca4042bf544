-- Mean-filled z-scores of price, popularity and stock, and one-hot category flags.
WITH s AS (
  SELECT avg(price) AS mp, avg(popularity) AS mpo, avg(stock) AS ms FROM product_catalog
), f AS (
  SELECT p.product_id, p.category, coalesce(p.price, s.mp) AS fp, coalesce(p.popularity, s.mpo) AS fpo,
         coalesce(CAST(p.stock AS DOUBLE), s.ms) AS fs, s.mp, s.mpo, s.ms
  FROM product_catalog p CROSS JOIN s
), d AS (
  SELECT stddev_pop(fp) AS sp, stddev_pop(fpo) AS spo, stddev_pop(fs) AS ss FROM f
), cats AS (
  SELECT list_sort(list(DISTINCT category)) AS cs FROM product_catalog
)
SELECT product_id,
       CASE WHEN sp = 0 THEN 0.0 ELSE (fp - mp) / sp END AS price_z,
       CASE WHEN spo = 0 THEN 0.0 ELSE (fpo - mpo) / spo END AS popularity_z,
       CASE WHEN ss = 0 THEN 0.0 ELSE (fs - ms) / ss END AS stock_z,
       MAP(cs, list_transform(cs, lambda c: CAST(c = category AS INTEGER))) AS category_flags
FROM f CROSS JOIN d CROSS JOIN cats
