SELECT partition_id, sequence_number,
       CASE WHEN bool_or(kind = 'rejected') THEN 'validation' ELSE 'storage' END AS failure_kind,
       count(DISTINCT time_generated) FILTER (kind <> 'processed') AS failure_count,
       min(time_generated) FILTER (kind <> 'processed') AS first_failure_at,
       max(time_generated) FILTER (kind <> 'processed') AS last_failure_at,
       min(time_generated) FILTER (kind = 'processed') AS processed_at,
       CASE WHEN processed_at IS NOT NULL THEN 'processed' WHEN failure_count >= 6 THEN 'exhausted'
            ELSE 'unfinished' END AS outcome
FROM logged WHERE known_partition IS NOT NULL AND sequence_number IS NOT NULL
GROUP BY partition_id, sequence_number HAVING failure_count > 0
