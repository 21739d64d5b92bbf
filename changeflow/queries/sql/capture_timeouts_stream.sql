SELECT * FROM (
    SELECT event_id, commit_timestamp,
           NOT EXISTS (FROM audit_records WHERE audit_path = expected_path
                       AND created_at <= sent.commit_timestamp + INTERVAL 300 SECONDS) AS record_overdue,
           NOT EXISTS (FROM processed WHERE processed.event_id = sent.event_id
                       AND time_generated <= sent.commit_timestamp + INTERVAL 600 SECONDS) AS telemetry_overdue
    FROM feed_events AS sent
)
WHERE record_overdue OR telemetry_overdue
