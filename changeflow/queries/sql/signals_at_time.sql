WITH marked AS (
    SELECT *, coalesce(commit_version <= (
        SELECT max(commit_version) FROM feed_rows WHERE commit_timestamp <= TIMESTAMPTZ '2026-03-03 00:00:00+00'
    ), false) AS past
    FROM changes
), written AS (
    SELECT * FROM marked WHERE past AND change_type <> 'update_preimage'
    QUALIFY row_number() OVER (PARTITION BY signal_id ORDER BY feed_order DESC) = 1
), restated AS (
    SELECT * FROM marked ANTI JOIN written USING (signal_id) WHERE NOT past
    QUALIFY row_number() OVER (PARTITION BY signal_id ORDER BY feed_order) = 1
)
SELECT signal_id, vehicle_id, signal_type, signal_value, event_timestamp, updated_at, commit_version
FROM written WHERE change_type <> 'delete'
UNION ALL
SELECT signal_id, vehicle_id, signal_type, signal_value, event_timestamp, updated_at, NULL
FROM restated WHERE change_type IN ('update_preimage', 'delete')
