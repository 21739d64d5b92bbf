SELECT delivery_id, reason, partition_id, sequence_number, broker_offset, enqueued_time, partition_key, body
FROM screened WHERE reason IS NOT NULL
