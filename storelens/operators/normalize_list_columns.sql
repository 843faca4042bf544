-- Shopper history texts parsed into arrays, one row per stored row.
SELECT customer_id, loaded_at, coalesce(list_filter(list_transform(string_split(regexp_replace(browsing_history, '[''"\[\]]', '', 'g'), ','), lambda i: regexp_replace(i, '^\s+|\s+$', '', 'g')), lambda i: i <> ''), []::VARCHAR[]) AS browsing_history,
       coalesce(list_filter(list_transform(string_split(regexp_replace(purchase_history, '[''"\[\]]', '', 'g'), ','), lambda i: regexp_replace(i, '^\s+|\s+$', '', 'g')), lambda i: i <> ''), []::VARCHAR[]) AS purchase_history
FROM shopper_records
