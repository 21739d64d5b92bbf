SELECT signal_id, vehicle_id, signal_type, signal_value, event_timestamp, updated_at, commit_version, audit_path
FROM judged_records
WHERE reason IS NULL AND commit_timestamp <= TIMESTAMPTZ '2026-03-10 00:00:00+00'
  AND event_id <> 'vehicle_signals-__kafka_smoke__-v0-insert'
QUALIFY row_number() OVER (PARTITION BY primary_key ORDER BY commit_version DESC, created_at, audit_path) = 1
