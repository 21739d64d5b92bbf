-- The message for each event of the feed and for each row of the initial snapshot.
SELECT origin, event_id, signal_id AS message_key,
       concat('{"event_id":', to_json(event_id),
              ',"source":"azure-databricks","catalog":"poc_notifications","schema":"main","table":"vehicle_signals"',
              ',"primary_key":', to_json(signal_id), ',"change_type":"', change_type,
              '","commit_version":', commit_version,
              ',"commit_timestamp":', strftime(commit_timestamp AT TIME ZONE 'UTC', '"%Y-%m-%dT%H:%M:%S.%gZ"'),
              ',"payload":{"signal_id":', to_json(signal_id), ',"vehicle_id":', to_json(vehicle_id),
              ',"signal_type":', to_json(signal_type), ',"signal_value":', wire_value,
              ',"event_timestamp":', strftime(event_timestamp AT TIME ZONE 'UTC', '"%Y-%m-%dT%H:%M:%S.%gZ"'),
              ',"updated_at":', strftime(updated_at AT TIME ZONE 'UTC', '"%Y-%m-%dT%H:%M:%S.%gZ"'), '}}')
           AS message_value
FROM (
    SELECT 'feed' AS origin, * FROM feed_events
    UNION ALL BY NAME
    SELECT 'snapshot' AS origin, *, 'vehicle_signals-' || signal_id || '-v10000000-insert' AS event_id,
           'insert' AS change_type, 10000000 AS commit_version,
           TIMESTAMPTZ '2026-03-16 00:00:00+00' AS commit_timestamp
    FROM vehicle_signals
) JOIN wire_numbers USING (signal_value)
