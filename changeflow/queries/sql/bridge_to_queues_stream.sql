WITH firsts AS (
    SELECT * FROM accepted WHERE event_id <> 'vehicle_signals-__kafka_smoke__-v0-insert'
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival) = 1
), queued AS (
    SELECT DISTINCT subscriber, event_id, delivery_id, vehicle_id, arrival, text
    FROM firsts JOIN subscription_rules AS wanted
      ON coalesce(wanted.change_type = firsts.change_type, true)
     AND coalesce(wanted.signal_type = firsts.signal_type, true)
     AND coalesce(starts_with(vehicle_id, vehicle_prefix), true)
     AND (min_value IS NULL OR (signal_value >= min_value AND NOT isnan(min_value)))
     AND (max_value IS NULL OR (signal_value <= max_value AND NOT isnan(max_value)))
)
SELECT subscriber, event_id, delivery_id, vehicle_id AS session_id,
       row_number() OVER (PARTITION BY subscriber, vehicle_id ORDER BY arrival) AS session_position,
       text AS message_value
FROM queued
