WITH reports AS (
    SELECT event_id, min(time_generated) AS first_at, bool_or(errors <> '') AS incomplete FROM processed GROUP BY 1
), overtaken AS (
    SELECT later.event_id FROM feed_events AS later JOIN feed_events AS earlier USING (signal_id)
    WHERE later.change_type = 'update_postimage' AND earlier.change_type = 'insert'
      AND earlier.commit_timestamp < later.commit_timestamp AND earlier.commit_version >= later.commit_version
), judged AS (
    SELECT event_id, change_type, (epoch_us(first_at) - epoch_us(commit_timestamp) // 1000 * 1000) / 1000 AS elapsed,
           CASE WHEN event_id IN (FROM overtaken) THEN 'out_of_order'
                WHEN record_count = 0 THEN 'missing' WHEN record_count > 1 THEN 'multiple'
                WHEN first_path <> expected_path THEN 'misplaced'
                WHEN event_id IN (SELECT event_id FROM reconcile_content WHERE NOT content_ok) THEN 'content'
                WHEN change_type = 'update_postimage'
                 AND 'vehicle_signals-' || signal_id || '-v' || commit_version || '-update_preimage'
                     IN (SELECT record_id FROM records) THEN 'preimage_captured'
                WHEN first_at IS NULL THEN 'no_telemetry' WHEN incomplete THEN 'bad_telemetry'
                WHEN elapsed < 0 THEN 'negative_latency' ELSE 'passed' END AS verdict
    FROM feed_events JOIN reconcile_capture USING (event_id, expected_path) LEFT JOIN reports USING (event_id)
)
SELECT event_id, change_type, verdict, CASE WHEN verdict = 'passed' THEN elapsed END AS latency_ms FROM judged
