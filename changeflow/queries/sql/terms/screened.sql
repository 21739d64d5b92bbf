-- The deliveries with their decoded bodies and the reason for rejecting them.
SELECT placed.*, verdicts.*,
       CASE WHEN text IS NULL THEN 'malformed' ELSE fault END AS decode_error,
       CASE WHEN partition_id IS NULL THEN 'no_partition' ELSE coalesce(decode_error, flaw) END AS reason,
       CAST(commit_timestamp AT TIME ZONE 'UTC' AS DATE) AS commit_date,
       'events/poc_notifications/main/vehicle_signals/' || strftime(commit_date, '%Y/%m/%d/') || event_id || '.json'
           AS audit_path
FROM placed LEFT JOIN verdicts ON encode(text) = body
