WITH copies AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival) AS place,
           row_number() OVER (PARTITION BY event_id, partition_id, sequence_number ORDER BY arrival) AS reading,
           (commit_timestamp, vehicle_id, signal_type, signal_value, event_timestamp, updated_at) AS content
    FROM accepted
)
SELECT later.delivery_id, event_id, original.delivery_id AS first_delivery_id,
       CASE WHEN later.reading > 1 THEN 'reread' WHEN later.commit_date <> original.commit_date THEN 'redated'
            WHEN later.content <> original.content THEN 'conflict' WHEN later.body <> original.body THEN 'respelled'
            ELSE 'resent' END AS cause,
       (epoch_us(later.enqueued_time) - epoch_us(original.enqueued_time)) / 1000 AS delay_ms
FROM copies AS later JOIN copies AS original USING (event_id)
WHERE later.place > 1 AND original.place = 1
