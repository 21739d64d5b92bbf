SELECT audit_path, sent.event_id,
       coalesce(decode_error, concat_ws(',',
           CASE WHEN kept.event_id IS DISTINCT FROM sent.event_id THEN 'event_id' END,
           CASE WHEN source_name IS DISTINCT FROM 'azure-databricks' THEN 'source' END,
           CASE WHEN [catalog_name, schema_name, table_name]
                     IS DISTINCT FROM ['poc_notifications', 'main', 'vehicle_signals'] THEN 'location' END,
           CASE WHEN primary_key IS DISTINCT FROM sent.signal_id THEN 'primary_key' END,
           CASE WHEN kept.change_type IS DISTINCT FROM sent.change_type THEN 'change_type' END,
           CASE WHEN kept.commit_version <> sent.commit_version THEN 'commit_version' END,
           CASE WHEN epoch_us(kept.commit_timestamp) // 1000 <> epoch_us(sent.commit_timestamp) // 1000
                THEN 'commit_timestamp' END,
           CASE WHEN kept.signal_id IS DISTINCT FROM sent.signal_id THEN 'payload_signal_id' END,
           CASE WHEN kept.vehicle_id IS DISTINCT FROM sent.vehicle_id THEN 'payload_vehicle_id' END,
           CASE WHEN kept.signal_type IS DISTINCT FROM sent.signal_type THEN 'payload_signal_type' END,
           CASE WHEN kept.signal_value IS DISTINCT FROM sent.signal_value THEN 'payload_signal_value' END))
           AS failed_checks,
       failed_checks = '' AS content_ok
FROM judged_records AS kept JOIN feed_events AS sent ON sent.event_id = record_id
