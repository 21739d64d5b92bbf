SELECT delivery_id, decode_error, event_id, source_name, catalog_name, schema_name, table_name,
       primary_key, change_type, commit_version, commit_timestamp,
       signal_id, vehicle_id, signal_type, signal_value, event_timestamp, updated_at
FROM screened
