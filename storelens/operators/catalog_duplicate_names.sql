-- Trimmed, lower-cased names held by two or more catalog rows.
SELECT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS name_key, list_sort(list(product_id)) AS product_ids,
       count(*) AS product_count
FROM product_catalog GROUP BY 1 HAVING count(*) >= 2
