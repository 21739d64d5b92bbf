WITH latest AS (
    SELECT *, TIMESTAMPTZ '2026-03-17 00:00:00+00' AS committed FROM change_requests
    WHERE lower(change_mode) IN ('insert', 'update') AND regexp_full_match(signal_id, '[A-Za-z0-9._-]+')
      AND signal_value IS NOT NULL
      AND (signal_id IN (SELECT signal_id FROM vehicle_signals) OR (vehicle_id IS NOT NULL AND signal_type IS NOT NULL))
    QUALIFY row_number() OVER (PARTITION BY signal_id ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT signal_id, coalesce(held.vehicle_id, latest.vehicle_id) AS vehicle_id,
       coalesce(held.signal_type, latest.signal_type) AS signal_type,
       coalesce(latest.signal_value, held.signal_value) AS signal_value,
       coalesce(event_timestamp, committed) AS event_timestamp,
       CASE WHEN latest.signal_value <> held.signal_value THEN committed ELSE coalesce(updated_at, committed) END
           AS updated_at,
       CASE WHEN held.signal_id IS NULL THEN 'inserted'
            WHEN latest.signal_value <> held.signal_value THEN 'updated' ELSE 'unchanged' END AS merge_action
FROM vehicle_signals AS held FULL JOIN latest USING (signal_id)
