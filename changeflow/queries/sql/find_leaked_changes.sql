SELECT DISTINCT audit_path, event_id, signal_id, commit_version, change_type, created_at
FROM records JOIN feed_rows ON event_id = record_id
WHERE change_type NOT IN ('insert', 'update_postimage')
