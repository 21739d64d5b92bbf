WITH keys AS (
    SELECT 'vehicle_signals' AS held_by, signal_id FROM vehicle_signals
    UNION ALL SELECT 'signal_replica', signal_id FROM signal_replica
    UNION ALL SELECT 'signal_imports', signal_id FROM signal_imports
)
SELECT table_name, count(held_by) AS row_count,
       count(held_by) FILTER (coalesce(signal_id, '') = '') AS invalid_key_count,
       count(DISTINCT signal_id) AS distinct_key_count
FROM (VALUES ('vehicle_signals'), ('signal_replica'), ('signal_imports')) AS names(table_name)
LEFT JOIN keys ON held_by = table_name
GROUP BY table_name
