SELECT 'vehicle_signals' AS table_name, commit_version,
       count(*) FILTER (change_type <> 'update_preimage') AS change_count,
       concat('{"table":"vehicle_signals","version":', commit_version, ',"changeCount":', change_count, '}')
           AS message_value
FROM changes GROUP BY commit_version
