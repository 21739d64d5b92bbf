WITH failures AS (
    SELECT coalesce(known_partition, 'unknown') AS label, time_generated, event_id,
           time_generated > lag(time_generated) OVER (PARTITION BY label ORDER BY time_generated) + INTERVAL 60 SECONDS
               AS after_pause
    FROM logged WHERE kind = 'failed'
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY label ORDER BY time_generated) AS incident FROM failures
)
SELECT label AS partition_id, min(time_generated) AS started_at, max(time_generated) AS ended_at,
       count(*) AS failure_count, count(DISTINCT event_id) AS event_count
FROM numbered GROUP BY label, incident
