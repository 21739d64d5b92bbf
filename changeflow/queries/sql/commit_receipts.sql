SELECT event_id AS expected_event_id, signal_id, commit_version,
       strftime(commit_timestamp AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') AS commit_timestamp,
       change_type, expected_path
FROM feed_events
