WITH messages AS (
    SELECT partition_id, date_trunc('second', enqueued_time) AS moment, coalesce(octet_length(body), 0) AS size
    FROM placed
    QUALIFY partition_id IS NULL OR row_number() OVER (PARTITION BY partition_id, sequence_number ORDER BY arrival) = 1
), loads AS (
    SELECT 'partition' AS load_scope, partition_id, moment, count(*) AS sent, CAST(sum(size) AS BIGINT) AS size
    FROM messages WHERE partition_id IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'broker', 'all', moment, count(*), CAST(sum(size) AS BIGINT) FROM messages GROUP BY moment
)
SELECT load_scope, partition_id, CAST(sum(sent) AS BIGINT) AS message_count, CAST(sum(size) AS BIGINT) AS byte_count,
       count(*) AS active_seconds,
       max(sent) AS peak_messages, first(moment ORDER BY sent DESC, moment) AS peak_messages_at,
       max(size) AS peak_bytes, first(moment ORDER BY size DESC, moment) AS peak_bytes_at
FROM loads GROUP BY ALL
