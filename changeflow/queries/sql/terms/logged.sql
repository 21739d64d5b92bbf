-- The receiver's processed, rejected and failed rows with typed properties.
SELECT time_generated,
       CASE event_name WHEN 'DeltaChangeProcessed' THEN 'processed' WHEN 'DeltaChangeValidationFailed' THEN 'rejected'
                       WHEN 'DeltaChangePersistenceFailed' THEN 'failed' END AS kind,
       props['event_id'] AS event_id, props['partition'] AS partition_id, props['offset'] AS broker_offset,
       CASE WHEN regexp_matches(partition_id, '[^\pZ\t-\r\x85]') THEN partition_id END AS known_partition,
       CASE WHEN regexp_full_match(props['sequence_number'], '-?\d+')
            THEN TRY_CAST(props['sequence_number'] AS BIGINT) END AS sequence_number,
       CASE WHEN regexp_full_match(props['commit_version'], '-?\d+')
            THEN TRY_CAST(props['commit_version'] AS BIGINT) END AS commit_version,
       CASE WHEN regexp_full_match(props['receiver_latency_ms'], '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
             AND isfinite(TRY_CAST(props['receiver_latency_ms'] AS DOUBLE))
            THEN TRY_CAST(props['receiver_latency_ms'] AS DOUBLE) END AS receiver_latency_ms,
       CASE lower(props['duplicate']) WHEN 'true' THEN true WHEN 'false' THEN false END AS duplicate,
       props['change_type'] AS change_type,
       times[1] AS commit_timestamp, times[2] AS enqueued_time
FROM (
    SELECT *,
           [CASE WHEN regexp_full_match(written, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?'
                                                 || '(Z|[+-]((0\d|1[0-3]):[0-5]\d|14:00))')
                      AND written >= '0001' THEN TRY_CAST(written AS TIMESTAMPTZ) END
            FOR written IN [props['commit_timestamp'], props['enqueued_time']]] AS times
    FROM receiver_telemetry
)
WHERE kind IS NOT NULL
