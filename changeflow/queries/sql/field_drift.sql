WITH levels AS (
    SELECT text, 'envelope' AS drift_level, names AS found,
           ['event_id', 'source', 'catalog', 'schema', 'table', 'primary_key', 'change_type', 'commit_version',
            'commit_timestamp', 'payload'] AS wanted
    FROM json_objects
    UNION ALL
    SELECT text, 'payload', payload_names,
           ['signal_id', 'vehicle_id', 'signal_type', 'signal_value', 'event_timestamp', 'updated_at']
    FROM json_objects
)
SELECT delivery_id, drift_level,
       coalesce(array_to_string(list_sort([name FOR name IN wanted IF name NOT IN found]), ','), '') AS missing_fields,
       coalesce(array_to_string(list_sort([name FOR name IN found IF name NOT IN wanted]), ','), '') AS extra_fields
FROM deliveries JOIN levels ON encode(text) = body
WHERE list_sort(found) <> list_sort(wanted)
