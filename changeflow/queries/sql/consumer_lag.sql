WITH handled AS (SELECT partition_id, max(sequence_number) AS handled_sequence FROM logged GROUP BY 1), marked AS (
    SELECT *, coalesce(sequence_number > handled_sequence, true) AS waiting
    FROM placed LEFT JOIN handled USING (partition_id) WHERE partition_id IS NOT NULL
)
SELECT partition_id, max(sequence_number) AS head_sequence, handled_sequence,
       count(DISTINCT sequence_number) FILTER (waiting) AS backlog_count,
       min(enqueued_time) FILTER (waiting) AS oldest_waiting_at,
       count(DISTINCT sequence_number) FILTER (waiting AND enqueued_time < TIMESTAMPTZ '2026-03-14 00:00:00+00')
           AS past_retention_count
FROM marked GROUP BY partition_id, handled_sequence
