-- Brute force: weighted cosine of every candidate against every history product.
WITH e AS (
  SELECT interaction_id, customer_id, product_id,
         replace(lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')), '-', '_') AS event_type,
         event_ts, dwell_time, session_id, category
  FROM (SELECT DISTINCT interaction_id, customer_id, product_id, event_type, event_ts,
                        dwell_time, session_id, category FROM event_logs)
),
seg AS (
  SELECT customer_id, lower(regexp_replace(segment_tag, '^\s+|\s+$', '', 'g')) AS segment_tag
  FROM customer_segments WHERE segment_tag IS NOT NULL
),
typ AS (
  SELECT customer_id, product_id, event_type, count(*) AS n,
         count(*) * CASE event_type WHEN 'click' THEN 1.0 WHEN 'add_to_cart' THEN 2.0
                                    WHEN 'purchase' THEN 3.0 ELSE 1.0 END AS c
  FROM e WHERE customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2, 3
),
vec AS (
  SELECT product_id, CAST(embedding AS DOUBLE[]) AS v,
         sqrt(list_sum(list_transform(CAST(embedding AS DOUBLE[]), lambda x: x * x))) AS nrm
  FROM product_embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL)) = 0
    AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
prefs AS (
  SELECT segment_tag, product_id,
         row_number() OVER (PARTITION BY segment_tag ORDER BY purchase_count DESC, product_id) AS rank
  FROM (
    SELECT s.segment_tag, e.product_id, count(*) AS purchase_count
    FROM e JOIN product_catalog p ON p.product_id = e.product_id JOIN seg s ON s.customer_id = e.customer_id
    WHERE e.event_type = 'purchase' AND e.customer_id IS NOT NULL
    GROUP BY 1, 2)
),
cold AS (
  SELECT c.customer_id, s.segment_tag
  FROM customer_sessions c LEFT JOIN seg s ON s.customer_id = c.customer_id
  WHERE c.customer_id NOT IN (SELECT customer_id FROM e WHERE customer_id IS NOT NULL)
), pop AS (
  SELECT product_id, row_number() OVER (ORDER BY popularity DESC NULLS LAST, product_id) AS rank
  FROM product_catalog QUALIFY rank <= 5
), cold_recs AS (
  SELECT c.customer_id, CAST(p.rank AS INTEGER) AS rank, p.product_id, CAST(0.5 AS DOUBLE) AS score
  FROM cold c JOIN prefs p ON p.segment_tag = c.segment_tag WHERE p.rank <= 5
  UNION ALL
  SELECT c.customer_id, CAST(p.rank AS INTEGER) AS rank, p.product_id, CAST(0.5 AS DOUBLE) AS score
  FROM cold c CROSS JOIN pop p
  WHERE c.segment_tag IS NULL OR c.segment_tag NOT IN (SELECT segment_tag FROM prefs WHERE rank <= 5)
),
w AS (
  SELECT customer_id, product_id, arg_max(c, event_type) AS w FROM typ
  WHERE customer_id IN (SELECT customer_id FROM customer_sessions) GROUP BY 1, 2
), hv AS (
  SELECT w.customer_id, w.w, vec.v, vec.nrm FROM w JOIN vec ON vec.product_id = w.product_id
), nv AS (
  SELECT customer_id, count(*) AS nv FROM hv GROUP BY 1
), cand AS (
  SELECT vec.* FROM vec WHERE product_id IN (SELECT product_id FROM product_catalog)
), buy AS (
  SELECT DISTINCT s.segment_tag, e.product_id FROM e JOIN seg s ON s.customer_id = e.customer_id
  WHERE e.event_type = 'purchase'
), pairs AS (
  SELECT hv.customer_id, c.product_id, sum(hv.w * list_dot_product(hv.v, c.v) / (hv.nrm * c.nrm)) AS sw
  FROM hv CROSS JOIN cand c GROUP BY 1, 2
), scored AS (
  SELECT p.customer_id, p.product_id,
         p.sw / nv.nv * CASE WHEN b.product_id IS NOT NULL THEN 1.2 ELSE 1.0 END AS score
  FROM pairs p JOIN nv ON nv.customer_id = p.customer_id
  LEFT JOIN seg s ON s.customer_id = p.customer_id
  LEFT JOIN buy b ON b.segment_tag = s.segment_tag AND b.product_id = p.product_id
  LEFT JOIN w h ON h.customer_id = p.customer_id AND h.product_id = p.product_id
  WHERE h.customer_id IS NULL
), ranked AS (
  SELECT customer_id,
         CAST(row_number() OVER (PARTITION BY customer_id ORDER BY round(score, 9) DESC, product_id) AS INTEGER) AS rank,
         product_id, round(score, 9) AS score
  FROM scored
)
SELECT * FROM ranked WHERE rank <= 5
UNION ALL
SELECT * FROM cold_recs
