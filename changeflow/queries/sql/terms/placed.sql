-- The deliveries with their partition resolved.
WITH contexts AS (
    SELECT *,
           CASE WHEN regexp_matches(partition_id, '[^\pZ\t-\r\x85]') THEN partition_id END AS direct,
           CASE WHEN json_valid(partition_context) THEN partition_context END AS context,
           '$.' || [name FOR name IN json_keys(context) IF lower(name) = 'partitionid'][1] AS member
    FROM deliveries
)
SELECT delivery_id,
       coalesce(direct, CASE WHEN json_type(context, member) IN ('VARCHAR', 'BIGINT', 'UBIGINT')
                              AND regexp_matches(context ->> member, '[^\pZ\t-\r\x85]')
                             THEN context ->> member END) AS partition_id,
       direct, sequence_number, broker_offset, enqueued_time, partition_key, body,
       [epoch_us(enqueued_time), sequence_number, delivery_id] AS arrival
FROM contexts
