WITH counted AS (
    SELECT replay_id, asked.event_id, (SELECT count(*) FROM records WHERE record_id = asked.event_id) AS record_count,
           count(time_generated) AS duplicate_count, min(time_generated) AS first_duplicate_at
    FROM replay_requests AS asked
    LEFT JOIN processed ON processed.event_id = asked.event_id AND duplicate AND time_generated >= started_at
    GROUP BY replay_id, asked.event_id
)
SELECT *, CASE WHEN record_count = 0 THEN 'no_record' WHEN record_count > 1 THEN 'multiple_records'
               WHEN duplicate_count = 0 THEN 'no_duplicate_seen' ELSE 'passed' END AS verdict
FROM counted
