-- One row per group of log rows equal in all columns but ingested_at, keeping the earliest arrival.
SELECT interaction_id, customer_id, product_id, event_type, event_ts, dwell_time, session_id, category,
       min(ingested_at) AS ingested_at
FROM event_logs
GROUP BY interaction_id, customer_id, product_id, event_type, event_ts, dwell_time, session_id, category
