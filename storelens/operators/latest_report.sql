-- Newest stored report, its JSON validity and the report count.
SELECT report_id, report_type, created_at, data_blob, coalesce(json_valid(data_blob), false) AS is_valid_json,
       (SELECT count(*) FROM report_documents) AS report_count
FROM report_documents ORDER BY created_at DESC, report_id DESC LIMIT 1
