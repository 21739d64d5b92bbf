SELECT event_id, signal_id, commit_version,
       lag(commit_version) OVER (PARTITION BY signal_id ORDER BY commit_timestamp, feed_order) AS previous_version,
       coalesce(previous_version < commit_version, true) AS in_order
FROM feed_events
