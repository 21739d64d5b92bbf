WITH probe AS (SELECT 'vehicle_signals-__kafka_smoke__-v0-insert' AS id)
SELECT id AS event_id, '__kafka_smoke__' AS message_key,
       CAST(json_object(
           'event_id', id, 'source', 'azure-databricks', 'catalog', 'poc_notifications', 'schema', 'main',
           'table', 'vehicle_signals', 'primary_key', message_key, 'change_type', 'insert', 'commit_version', 0,
           'commit_timestamp', '2000-01-01T00:00:00.000Z',
           'payload', json_object(
               'signal_id', message_key, 'vehicle_id', 'connectivity-probe', 'signal_type', 'connectivity',
               'signal_value', 0e0, 'event_timestamp', '2000-01-01T00:00:00.000Z',
               'updated_at', '2000-01-01T00:00:00.000Z')) AS VARCHAR) AS message_value,
       (SELECT count(*) FROM accepted WHERE accepted.event_id = id) AS delivery_count,
       (SELECT count(*) FROM records WHERE record_id = id) AS record_count,
       (SELECT count(*) FROM processed WHERE processed.event_id = id) AS processed_count,
       (SELECT list(folder) FROM records WHERE record_id = id) IS NOT DISTINCT FROM ['2000/01/01/'] AS captured_once
FROM probe
