WITH lost AS (
    SELECT *,
           (SELECT count(*) FROM accepted WHERE accepted.event_id = sent.event_id) AS delivery_count,
           (SELECT count(*) FROM logged WHERE logged.event_id = sent.event_id AND kind = 'failed') AS failed_count
    FROM feed_events AS sent WHERE event_id NOT IN (SELECT record_id FROM records)
)
SELECT event_id, signal_id, commit_version,
       CASE WHEN refusal IS NOT NULL THEN 'invalid_at_source'
            WHEN event_id IN (SELECT event_id FROM processed) THEN 'record_lost'
            WHEN failed_count > 0 THEN 'storage_failed' WHEN delivery_count > 0 THEN 'waiting'
            ELSE 'no_trace' END AS cause,
       delivery_count, failed_count
FROM lost
