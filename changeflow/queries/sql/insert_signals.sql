WITH lone AS (
    SELECT * FROM change_requests WHERE lower(change_mode) = 'insert' QUALIFY count(*) OVER (PARTITION BY signal_id) = 1
)
SELECT *, false AS inserted FROM vehicle_signals
UNION ALL
SELECT signal_id, vehicle_id, signal_type, signal_value,
       TIMESTAMPTZ '2026-03-17 00:00:00+00', TIMESTAMPTZ '2026-03-17 00:00:00+00', true
FROM lone ANTI JOIN vehicle_signals USING (signal_id)
WHERE regexp_full_match(signal_id, '[A-Za-z0-9._-]+')
  AND vehicle_id IS NOT NULL AND signal_type IS NOT NULL AND signal_value IS NOT NULL
