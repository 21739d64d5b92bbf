-- Every feed row, repeats included, with its id, its path and its place in feed order.
SELECT * RENAME (_change_type AS change_type, _commit_version AS commit_version, _commit_timestamp AS commit_timestamp),
       'vehicle_signals-' || signal_id || '-v' || _commit_version || '-' || _change_type AS event_id,
       CAST(_commit_timestamp AT TIME ZONE 'UTC' AS DATE) AS commit_date,
       'events/poc_notifications/main/vehicle_signals/' || strftime(commit_date, '%Y/%m/%d/') || event_id || '.json'
           AS expected_path,
       [_commit_version, list_position(['update_preimage', 'delete', 'insert', 'update_postimage'], _change_type)]
           AS feed_order
FROM signal_changes
