WITH moves AS (
    SELECT signal_type, CASE WHEN change_type IN ('insert', 'update_postimage') THEN 1 ELSE -1 END AS direction,
           CASE WHEN abs(signal_value) < 1e20 THEN CAST(CAST(signal_value AS VARCHAR) AS DECIMAL(28, 6)) END AS amount
    FROM changes
)
SELECT signal_type, count(*) AS change_count, CAST(sum(direction) AS BIGINT) AS row_delta,
       CAST(coalesce(sum(direction * amount), 0) AS DECIMAL(38, 6)) AS value_delta,
       count(*) - count(amount) AS skipped_count
FROM moves GROUP BY signal_type
