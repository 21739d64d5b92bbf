WITH gaps AS (
    SELECT partition_id,
           lag(sequence_number) OVER (PARTITION BY partition_id ORDER BY sequence_number) + 1 AS first_missing,
           sequence_number - 1 AS last_missing, sequence_number - first_missing AS missing_count
    FROM placed WHERE partition_id IS NOT NULL QUALIFY missing_count > 0
)
SELECT *,
       (SELECT count(DISTINCT sequence_number) FROM logged
        WHERE logged.partition_id = gaps.partition_id AND sequence_number BETWEEN first_missing AND last_missing)
           AS handled_count
FROM gaps
