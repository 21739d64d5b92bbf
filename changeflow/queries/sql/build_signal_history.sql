SELECT event_id, signal_id, vehicle_id, signal_type, signal_value, event_timestamp, updated_at,
       commit_version AS from_version, lead(commit_version) OVER life AS to_version,
       commit_timestamp AS valid_from, lead(commit_timestamp) OVER life AS valid_to,
       lead(change_type) OVER life AS closed_by, closed_by IS NULL AS is_current
FROM changes WHERE change_type <> 'update_preimage'
WINDOW life AS (PARTITION BY signal_id ORDER BY feed_order)
QUALIFY change_type <> 'delete'
