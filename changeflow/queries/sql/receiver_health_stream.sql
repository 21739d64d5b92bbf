SELECT to_timestamp(epoch_us(time_generated) // 3600000000 * 3600) AS window_start,
       coalesce(known_partition, 'unknown') AS partition_id,
       count(*) FILTER (kind = 'processed') AS processed_count,
       count(*) FILTER (kind = 'processed' AND duplicate) AS duplicate_count,
       count(*) FILTER (kind = 'rejected') AS rejected_count,
       count(*) FILTER (kind = 'failed') AS failed_count,
       avg(receiver_latency_ms) FILTER (kind = 'processed') AS mean_latency_ms,
       max(receiver_latency_ms) FILTER (kind = 'processed') AS max_latency_ms
FROM logged GROUP BY 1, 2
