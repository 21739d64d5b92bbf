WITH abandoned AS (
    SELECT partition_id, sequence_number FROM logged WHERE kind = 'failed'
    EXCEPT SELECT partition_id, sequence_number FROM processed
)
SELECT audit_path, event_id, delivery_id, partition_id, sequence_number,
       primary_key AS message_key, text AS message_value
FROM accepted SEMI JOIN abandoned USING (partition_id, sequence_number) ANTI JOIN audit_records USING (audit_path)
QUALIFY row_number() OVER (PARTITION BY audit_path ORDER BY arrival) = 1
