WITH offers AS (
    SELECT *, CAST(NULL AS BIGINT) AS delivery_id, NULL AS arrival FROM signal_replica
    UNION ALL
    SELECT signal_id, vehicle_id, signal_type, signal_value, event_timestamp, updated_at, commit_version,
           delivery_id, arrival
    FROM accepted WHERE event_id <> 'vehicle_signals-__kafka_smoke__-v0-insert'
)
SELECT * EXCLUDE (arrival) FROM offers
QUALIFY row_number() OVER (PARTITION BY signal_id ORDER BY commit_version DESC, arrival NULLS FIRST) = 1
