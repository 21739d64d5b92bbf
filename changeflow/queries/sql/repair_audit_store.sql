SELECT event_id, expected_path AS audit_path,
       CASE WHEN refusal IS NULL THEN 'captured' ELSE 'rejected' END AS outcome,
       refusal AS reason, CASE WHEN refusal IS NULL THEN message_value END AS body
FROM feed_events JOIN wire_envelopes USING (event_id)
WHERE origin = 'feed' AND expected_path NOT IN (SELECT audit_path FROM audit_records)
