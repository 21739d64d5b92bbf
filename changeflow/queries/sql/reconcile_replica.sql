WITH compared AS (
    SELECT signal_id,
           CASE WHEN held.signal_id IS NULL THEN 'missing' WHEN origin.signal_id IS NULL THEN 'extra'
                ELSE 'different' END AS status,
           CASE WHEN status = 'different' THEN concat_ws(',',
               CASE WHEN held.vehicle_id <> origin.vehicle_id THEN 'vehicle_id' END,
               CASE WHEN held.signal_type <> origin.signal_type THEN 'signal_type' END,
               CASE WHEN held.signal_value <> origin.signal_value THEN 'signal_value' END,
               CASE WHEN epoch_us(held.event_timestamp) // 1000 <> epoch_us(origin.event_timestamp) // 1000
                    THEN 'event_timestamp' END,
               CASE WHEN epoch_us(held.updated_at) // 1000 <> epoch_us(origin.updated_at) // 1000
                    THEN 'updated_at' END) END AS differing_columns,
           commit_version AS replica_version
    FROM signal_replica AS held FULL JOIN vehicle_signals AS origin USING (signal_id)
), counted AS (
    SELECT *,
           (SELECT count(*) FROM changes WHERE changes.signal_id = compared.signal_id
            AND change_type <> 'update_preimage' AND coalesce(commit_version > replica_version, true)) AS pending_count
    FROM compared WHERE differing_columns IS DISTINCT FROM ''
)
SELECT *, pending_count = 0 AS needs_resync FROM counted
