SELECT import_id, signal_id,
       concat_ws(',',
           CASE WHEN signal_id IS NULL THEN 'null_signal_id' END,
           CASE WHEN vehicle_id IS NULL THEN 'null_vehicle_id' END,
           CASE WHEN signal_type IS NULL THEN 'null_signal_type' END,
           CASE WHEN signal_value IS NULL THEN 'null_signal_value' END,
           CASE WHEN event_timestamp IS NULL THEN 'null_event_timestamp' END,
           CASE WHEN updated_at IS NULL THEN 'null_updated_at' END,
           CASE WHEN NOT regexp_full_match(signal_id, '[A-Za-z0-9._-]+') THEN 'unsafe_key' END) AS errors,
       errors = '' AS is_valid
FROM signal_imports
