-- The texts that decode, with the list of rules that each breaks.
SELECT * EXCLUDE (fault, has_payload),
       concat_ws(',',
           CASE WHEN regexp_matches(event_id, '[^\pZ\t-\r\x85]') IS NOT TRUE THEN 'event_id' END,
           CASE WHEN source_name IS DISTINCT FROM 'azure-databricks' THEN 'source' END,
           CASE WHEN catalog_name IS DISTINCT FROM 'poc_notifications' THEN 'catalog' END,
           CASE WHEN schema_name IS DISTINCT FROM 'main' THEN 'schema' END,
           CASE WHEN table_name IS DISTINCT FROM 'vehicle_signals' THEN 'table' END,
           CASE WHEN regexp_full_match(primary_key, '[A-Za-z0-9._-]+') IS NOT TRUE THEN 'primary_key' END,
           CASE WHEN change_type IN ('insert', 'update_postimage') IS NOT TRUE THEN 'change_type' END,
           CASE WHEN commit_version < 0 THEN 'commit_version' END,
           CASE WHEN NOT has_payload THEN 'payload' END,
           CASE WHEN regexp_full_match(signal_id, '[A-Za-z0-9._-]+') IS NOT TRUE THEN 'signal_id' END,
           CASE WHEN regexp_matches(vehicle_id, '[^\pZ\t-\r\x85]') IS NOT TRUE THEN 'vehicle_id' END,
           CASE WHEN regexp_matches(signal_type, '[^\pZ\t-\r\x85]') IS NOT TRUE THEN 'signal_type' END,
           CASE WHEN isfinite(signal_value) IS NOT TRUE THEN 'signal_value' END,
           CASE WHEN (primary_key = signal_id) IS NOT TRUE THEN 'key_match' END,
           CASE WHEN (event_id = 'vehicle_signals-' || signal_id || '-v' || commit_version || '-' || change_type)
                     IS NOT TRUE THEN 'id_match' END,
           CASE WHEN regexp_full_match(event_id, 'vehicle_signals-[A-Za-z0-9._-]+-v\d+-(insert|update_postimage)')
                     IS NOT TRUE THEN 'id_pattern' END) AS errors
FROM decoded WHERE fault IS NULL
