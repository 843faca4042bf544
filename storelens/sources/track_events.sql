-- Tracked-event requests as interaction rows with defaults, or rejects.
WITH r AS (
  SELECT request_id, received_at, body,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS ok
  FROM web_requests WHERE endpoint = '/api/track_event'
), s AS (
  SELECT request_id, received_at, ok, CASE WHEN ok THEN body ELSE '{}' END AS body FROM r
), f AS (
  SELECT request_id, received_at, ok,
         CASE WHEN ok THEN regexp_replace(json_extract_string(body, '$.customer_id'), '^\s+|\s+$', '', 'g') END AS c,
         CASE WHEN ok THEN regexp_replace(json_extract_string(body, '$.product_id'), '^\s+|\s+$', '', 'g') END AS p,
         CASE WHEN ok THEN regexp_replace(json_extract_string(body, '$.event_type'), '^\s+|\s+$', '', 'g') END AS t,
         CASE WHEN ok THEN json_extract_string(body, '$.category') END AS cat,
         CASE WHEN ok THEN TRY_CAST(json_extract_string(body, '$.dwell_time') AS DOUBLE) END AS dwell,
         CASE WHEN ok THEN TRY_CAST(json_extract_string(body, '$.timestamp') AS TIMESTAMPTZ) END AS ts
  FROM s
), g AS (
  SELECT *, CASE WHEN NOT ok THEN 'bad_json'
                 WHEN coalesce(c, '') = '' OR coalesce(p, '') = '' OR coalesce(t, '') = '' THEN 'missing_field'
            END AS reason
  FROM f
)
SELECT request_id AS interaction_id,
       CASE WHEN reason IS NULL THEN c END AS customer_id,
       CASE WHEN reason IS NULL THEN p END AS product_id,
       CASE WHEN reason IS NULL THEN t END AS event_type,
       CASE WHEN reason IS NULL THEN coalesce(ts, received_at) END AS event_ts,
       CASE WHEN reason IS NULL THEN coalesce(dwell, 0.0) END AS dwell_time,
       CASE WHEN reason IS NULL THEN 'S' || strftime(received_at AT TIME ZONE 'UTC', '%Y%m%d%H%M%S') END AS session_id,
       CASE WHEN reason IS NULL THEN coalesce(cat, 'unknown') END AS category,
       CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status,
       reason AS reject_reason
FROM g
