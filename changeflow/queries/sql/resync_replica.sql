WITH compared AS (
    SELECT signal_id, held.commit_version AS replica_version,
           CASE WHEN held.signal_id IS NULL THEN 'insert' WHEN origin.signal_id IS NULL THEN 'delete'
                WHEN held.vehicle_id <> origin.vehicle_id OR held.signal_type <> origin.signal_type
                  OR held.signal_value <> origin.signal_value
                  OR epoch_us(held.event_timestamp) // 1000 <> epoch_us(origin.event_timestamp) // 1000
                  OR epoch_us(held.updated_at) // 1000 <> epoch_us(origin.updated_at) // 1000
                THEN 'update_postimage' END AS change_type
    FROM merge_changes_into_replica AS held FULL JOIN vehicle_signals AS origin USING (signal_id)
), known AS (
    SELECT * FROM vehicle_signals
    UNION ALL
    SELECT * EXCLUDE (commit_version, merge_action)
    FROM merge_changes_into_replica ANTI JOIN vehicle_signals USING (signal_id)
)
SELECT known.*, change_type, replica_version, CAST(10000000 AS BIGINT) AS commit_version,
       TIMESTAMPTZ '2026-03-16 00:00:00+00' AS commit_timestamp
FROM known JOIN compared USING (signal_id) WHERE change_type IS NOT NULL
