WITH timed AS (
    SELECT event_id, change_type, date_trunc('millisecond', commit_timestamp) AS commit_timestamp,
           (SELECT min(time_generated) FROM processed WHERE processed.event_id = sent.event_id) AS first_processed_at
    FROM feed_events AS sent
)
SELECT *, (epoch_us(first_processed_at) - epoch_us(commit_timestamp)) / 1000 AS latency_ms,
       CASE WHEN latency_ms IS NULL THEN 'no_telemetry' WHEN latency_ms < 0 THEN 'negative' ELSE 'ok' END AS status
FROM timed
