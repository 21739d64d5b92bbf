WITH watches AS (SELECT *, restarted_at + INTERVAL 60 SECONDS AS watch_end FROM publisher_restarts), seen AS (
    SELECT restart_id AS id, duplicate FROM watches JOIN processed ON time_generated BETWEEN restarted_at AND watch_end
    WHERE event_id IN (SELECT record_id FROM records WHERE created_at <= stopped_at)
), counted AS (
    SELECT restart_id,
           (SELECT count(*) FROM records WHERE created_at <= stopped_at) AS baseline_count,
           (SELECT count(*) FROM records WHERE created_at <= watch_end) AS final_count,
           (SELECT count(*) FROM feed_events WHERE commit_timestamp > stopped_at AND commit_timestamp <= watch_end)
               AS source_event_count,
           (SELECT count(*) FROM seen WHERE id = restart_id AND duplicate) AS duplicate_count,
           (SELECT count(*) FROM seen WHERE id = restart_id AND duplicate IS NOT TRUE) AS unflagged_count
    FROM watches
)
SELECT *, CASE WHEN unflagged_count > 0 THEN 'reprocessed'
               WHEN source_event_count = 0 AND baseline_count <> final_count THEN 'records_changed'
               ELSE 'passed' END AS verdict
FROM counted
