-- The processed rows, with the list of properties that each lacks.
SELECT *,
       concat_ws(',',
           CASE WHEN known_partition IS NULL THEN 'partition' END,
           CASE WHEN regexp_matches(broker_offset, '[^\pZ\t-\r\x85]') IS NOT TRUE THEN 'offset' END,
           CASE WHEN enqueued_time IS NULL THEN 'enqueued_time' END,
           CASE WHEN sequence_number IS NULL THEN 'sequence_number' END,
           CASE WHEN receiver_latency_ms IS NULL THEN 'receiver_latency_ms' END,
           CASE WHEN duplicate IS NULL THEN 'duplicate' END) AS errors
FROM logged WHERE kind = 'processed'
