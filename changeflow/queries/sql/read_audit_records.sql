SELECT audit_path, record_id AS event_id, body, created_at, decode_error,
       primary_key, change_type, commit_version, commit_timestamp,
       signal_id, vehicle_id, signal_type, signal_value, event_timestamp, updated_at
FROM judged_records
WHERE regexp_full_match(folder, '2026/03/0[2-8]/') AND record_id IN (SELECT event_id FROM replay_requests)
