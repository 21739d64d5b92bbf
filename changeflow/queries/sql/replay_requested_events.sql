WITH oldest AS (
    SELECT record_id, audit_path, reason, primary_key, body FROM judged_records
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY created_at, audit_path) = 1
)
SELECT replay_id, event_id,
       CASE WHEN audit_path IS NULL THEN 'not_found' WHEN reason IS NULL THEN 'replayed' ELSE 'invalid' END AS status,
       reason, audit_path,
       CASE WHEN status = 'replayed' THEN primary_key END AS message_key,
       CASE WHEN status = 'replayed' THEN body END AS message_value
FROM replay_requests LEFT JOIN oldest ON record_id = event_id
