SELECT audit_path, record_id AS event_id, strlen(body) AS byte_count, reason IS NULL AS is_valid, reason
FROM judged_records
WHERE folder = '2026/03/05/' AND regexp_full_match(record_id, '[A-Za-z0-9._-]{1,240}')
