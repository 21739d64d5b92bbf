SELECT time_generated, event_id, partition_id, broker_offset, sequence_number, enqueued_time, receiver_latency_ms,
       duplicate, change_type, commit_version
FROM processed
WHERE time_generated >= TIMESTAMPTZ '2026-03-04 00:00:00+00' AND event_id IN (SELECT event_id FROM replay_requests)
ORDER BY time_generated
