-- The members of each JSON object, and its fault if it has the wrong ones.
WITH timed AS (
    SELECT *,
           [CASE WHEN regexp_full_match(written, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?'
                                                 || '(Z|[+-]((0\d|1[0-3]):[0-5]\d|14:00))')
                      AND written >= '0001' THEN TRY_CAST(written AS TIMESTAMPTZ) END
            FOR written IN text ->> ['$.commit_timestamp', '$.payload.event_timestamp', '$.payload.updated_at']
           ] AS times
    FROM json_objects
)
SELECT text, payload_names IS NOT NULL AS has_payload,
       text ->> '$.event_id' AS event_id, text ->> '$.source' AS source_name, text ->> '$.catalog' AS catalog_name,
       text ->> '$.schema' AS schema_name, text ->> '$.table' AS table_name,
       text ->> '$.primary_key' AS primary_key, text ->> '$.change_type' AS change_type,
       CASE WHEN json_type(text, '$.commit_version') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(text ->> '$.commit_version' AS BIGINT) END AS commit_version,
       times[1] AS commit_timestamp,
       text ->> '$.payload.signal_id' AS signal_id, text ->> '$.payload.vehicle_id' AS vehicle_id,
       text ->> '$.payload.signal_type' AS signal_type,
       CASE WHEN json_type(text, '$.payload.signal_value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(text ->> '$.payload.signal_value' AS DOUBLE) END AS signal_value,
       times[2] AS event_timestamp, times[3] AS updated_at,
       CASE WHEN list_sort(names) <> ['catalog', 'change_type', 'commit_timestamp', 'commit_version', 'event_id',
                                      'payload', 'primary_key', 'schema', 'source', 'table']
              OR list_sort(payload_names) <> ['event_timestamp', 'signal_id', 'signal_type', 'signal_value',
                                              'updated_at', 'vehicle_id'] THEN 'fields'
            WHEN commit_version IS NULL OR commit_timestamp IS NULL
              OR json_type(text, '$.payload') NOT IN ('OBJECT', 'NULL')
              OR (has_payload AND (signal_value IS NULL OR event_timestamp IS NULL OR updated_at IS NULL))
              OR NOT list_has_all(['VARCHAR', 'NULL'], json_type(text, [
                     '$.event_id', '$.source', '$.catalog', '$.schema', '$.table', '$.primary_key', '$.change_type',
                     '$.payload.signal_id', '$.payload.vehicle_id', '$.payload.signal_type'])) THEN 'types'
       END AS fault
FROM timed
