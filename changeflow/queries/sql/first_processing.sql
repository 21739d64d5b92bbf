SELECT event_id, wanted AS kind, time_generated, partition_id, sequence_number, receiver_latency_ms
FROM processed JOIN (VALUES ('any'), ('duplicate')) AS kinds(wanted) ON wanted = 'any' OR duplicate
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_id, wanted
    ORDER BY time_generated, partition_id NULLS LAST, sequence_number NULLS LAST, receiver_latency_ms NULLS LAST) = 1
