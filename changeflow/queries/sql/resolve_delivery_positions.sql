SELECT delivery_id, partition_id,
       CASE WHEN direct IS NOT NULL THEN 'direct' WHEN partition_id IS NULL THEN 'none' ELSE 'context' END AS found_in,
       sequence_number, broker_offset, enqueued_time, partition_key
FROM placed
