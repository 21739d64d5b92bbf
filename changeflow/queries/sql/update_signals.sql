WITH lone AS (
    SELECT signal_id, signal_value AS wanted FROM change_requests WHERE lower(change_mode) = 'update'
    QUALIFY count(*) OVER (PARTITION BY signal_id) = 1
), applied AS (
    SELECT *, 'update_preimage' AS change_type, CAST(10000001 AS BIGINT) AS commit_version,
           TIMESTAMPTZ '2026-03-17 00:00:00+00' AS commit_timestamp
    FROM vehicle_signals JOIN lone USING (signal_id)
    WHERE regexp_full_match(signal_id, '[A-Za-z0-9._-]+') AND wanted <> signal_value
)
SELECT * EXCLUDE (wanted) FROM applied
UNION ALL
SELECT * EXCLUDE (wanted)
         REPLACE (wanted AS signal_value, commit_timestamp AS updated_at, 'update_postimage' AS change_type)
FROM applied
