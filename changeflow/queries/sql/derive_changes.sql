WITH earlier AS (SELECT * EXCLUDE (commit_version) FROM signal_replica), images AS (
    SELECT *, CASE WHEN signal_id IN (SELECT signal_id FROM vehicle_signals) THEN 'update_preimage' ELSE 'delete' END
              AS change_type
    FROM (FROM earlier EXCEPT FROM vehicle_signals)
    UNION ALL
    SELECT *, CASE WHEN signal_id IN (SELECT signal_id FROM earlier) THEN 'update_postimage' ELSE 'insert' END
    FROM (FROM vehicle_signals EXCEPT FROM earlier)
)
SELECT *, CAST(10000001 AS BIGINT) AS commit_version, TIMESTAMPTZ '2026-03-17 00:00:00+00' AS commit_timestamp
FROM images
