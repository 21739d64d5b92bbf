WITH applied AS (
    SELECT last_changes.*, held.signal_id IS NULL AS is_new
    FROM last_changes LEFT JOIN signal_replica AS held USING (signal_id)
    WHERE is_new OR held.commit_version < last_changes.commit_version
)
SELECT *, 'kept' AS merge_action FROM signal_replica ANTI JOIN applied USING (signal_id)
UNION ALL
SELECT signal_id, vehicle_id, signal_type, signal_value, event_timestamp, updated_at, commit_version,
       CASE WHEN is_new THEN 'inserted' ELSE 'updated' END
FROM applied WHERE change_type <> 'delete'
