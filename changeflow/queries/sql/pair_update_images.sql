WITH pre AS (FROM changes WHERE change_type = 'update_preimage'),
     post AS (FROM changes WHERE change_type = 'update_postimage')
SELECT signal_id, commit_version, pre.signal_value AS old_value, post.signal_value AS new_value,
       CASE WHEN pre.event_id IS NOT NULL AND post.event_id IS NOT NULL THEN concat_ws(',',
           CASE WHEN pre.vehicle_id <> post.vehicle_id THEN 'vehicle_id' END,
           CASE WHEN pre.signal_type <> post.signal_type THEN 'signal_type' END,
           CASE WHEN old_value <> new_value THEN 'signal_value' END,
           CASE WHEN pre.event_timestamp <> post.event_timestamp THEN 'event_timestamp' END,
           CASE WHEN pre.updated_at <> post.updated_at THEN 'updated_at' END) END AS changed_columns,
       CASE WHEN pre.event_id IS NULL THEN 'no_preimage' WHEN post.event_id IS NULL THEN 'no_postimage'
            WHEN regexp_matches(changed_columns, 'vehicle_id|signal_type|event_timestamp') THEN 'forbidden_column'
            WHEN old_value = new_value THEN 'same_value' ELSE 'ok' END AS status
FROM pre FULL JOIN post USING (signal_id, commit_version)
