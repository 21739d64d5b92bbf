WITH firsts AS (
    SELECT * FROM accepted WHERE event_id <> 'vehicle_signals-__kafka_smoke__-v0-insert'
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival) = 1
), windowed AS (
    SELECT *, to_timestamp((epoch_us(commit_timestamp) // 900000000 - unnest(range(4))) * 900) AS window_start
    FROM firsts
)
SELECT window_start, signal_type, count(*) AS event_count,
       min(signal_value) AS min_value, max(signal_value) AS max_value, avg(signal_value) AS mean_value
FROM windowed GROUP BY ALL
