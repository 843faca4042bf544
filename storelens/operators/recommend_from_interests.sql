-- Brute force: score every product for every customer, then apply the category quotas.
WITH cust AS (
  SELECT customer_id, coalesce(list_filter(list_transform(string_split(regexp_replace(interests, '[''"\[\]]', '', 'g'), ','),
                   lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))), lambda x: x <> ''), []::VARCHAR[]) AS interests FROM customer_sessions
),
l AS (SELECT DISTINCT interests FROM cust WHERE len(interests) > 0),
occ AS (
  SELECT interests, len(interests) AS m, unnest(interests) AS t, unnest(generate_series(1, len(interests))) AS pos FROM l
), tax AS (
  SELECT lower(keyword) AS k, category, subcategory FROM taxonomy_keywords
), th AS (
  SELECT o.interests, o.pos,
         count(DISTINCT x.category) FILTER (WHERE x.subcategory IS NULL) AS h6,
         count(DISTINCT x.category || chr(1) || x.subcategory) FILTER (WHERE x.subcategory IS NOT NULL) AS h4
  FROM occ o LEFT JOIN tax x ON contains(o.t, x.k) OR contains(x.k, o.t)
  GROUP BY o.interests, o.pos
), lt AS (
  SELECT interests, least(sum(h6), 3) AS a6, sum(h4) AS s4 FROM th GROUP BY interests
), taxo AS (
  SELECT interests,
         CASE WHEN a6 + least(s4, 3 - a6) = 0 THEN 0.0
              ELSE (a6 * 0.6 + least(s4, 3 - a6) * 0.4) / (a6 + least(s4, 3 - a6)) / 1.8 END AS taxo
  FROM lt
), p AS (
  SELECT product_id, lower(name) AS n, lower(coalesce(description, '')) AS d, lower(category) AS c FROM product_catalog
), pair AS (
  SELECT o.interests, any_value(o.m) AS m, p.product_id,
         sum(1.2 * CAST(contains(p.n, o.t) AS INT) + 0.8 * CAST(contains(p.d, o.t) AS INT)
             + 1.0 * CAST(contains(p.c, o.t) AS INT)) AS ds,
         sum(list_sum(list_transform(list_filter(regexp_split_to_array(o.t, '\s+'), lambda u: length(u) > 3),
             lambda u: 0.7 * CAST(contains(p.n, u) AS INT) + 0.4 * CAST(contains(p.d, u) AS INT)))) AS ks
  FROM occ o CROSS JOIN p GROUP BY o.interests, p.product_id
), sc AS (
  SELECT pair.interests, product_id, least(1.0, ds / (3.0 * m)) AS dd,
         least(1.0, coalesce(ks, 0.0) / (1.1 * m)) AS kk, taxo
  FROM pair JOIN taxo ON taxo.interests = pair.interests
), fsc AS (
  SELECT interests, product_id,
         greatest(0.1, CASE WHEN dd > 0.8 THEN least(1.0, 1.2 * (0.5 * dd + 0.3 * taxo + 0.2 * kk))
                            ELSE 0.5 * dd + 0.3 * taxo + 0.2 * kk END) AS score
  FROM sc
),
prim AS (
  SELECT customer_id, interests, CASE WHEN contains(array_to_string(interests, ' '), 'book') OR contains(array_to_string(interests, ' '), 'fiction') OR contains(array_to_string(interests, ' '), 'novel') OR contains(array_to_string(interests, ' '), 'reading') OR contains(array_to_string(interests, ' '), 'mystery') THEN 'Books'
              WHEN contains(array_to_string(interests, ' '), 'tech') OR contains(array_to_string(interests, ' '), 'gadget') OR contains(array_to_string(interests, ' '), 'electronic') THEN 'Electronics'
              WHEN contains(array_to_string(interests, ' '), 'fashion') OR contains(array_to_string(interests, ' '), 'clothing') OR contains(array_to_string(interests, ' '), 'wear') OR contains(array_to_string(interests, ' '), 'apparel') THEN 'Fashion' END AS prim FROM cust
), allp AS (
  SELECT c.customer_id, c.prim, p.product_id, p.category, p.name, p.description, p.price, p.popularity,
         CASE WHEN len(c.interests) = 0 THEN 0.5 ELSE coalesce(f.score, 0.1) END AS interest_score
  FROM prim c CROSS JOIN product_catalog p
  LEFT JOIN fsc f ON f.interests = c.interests AND f.product_id = p.product_id
), ranked AS (
  SELECT *, CASE WHEN prim IS NOT NULL AND category = prim THEN 0 ELSE 1 END AS side,
         row_number() OVER (PARTITION BY customer_id, CASE WHEN prim IS NOT NULL AND category = prim THEN 0 ELSE 1 END
                            ORDER BY round(interest_score, 9) DESC, product_id) AS sr
  FROM allp
), picked AS (
  SELECT * FROM ranked WHERE sr <= CASE WHEN prim IS NULL THEN 5 WHEN side = 0 THEN 4 ELSE 1 END
)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY side, sr) AS INTEGER) AS rank,
       product_id, interest_score, 0.7 * interest_score + 0.3 * coalesce(popularity, 0.0) / 100.0 AS score,
       name, description, price, category
FROM picked
