SELECT delivery_id, 'rejected' AS outcome, reason, NULL AS event_id, NULL AS audit_path
FROM screened WHERE reason IS NOT NULL
UNION ALL
SELECT delivery_id,
       CASE WHEN audit_path IN (SELECT audit_path FROM audit_records)
              OR row_number() OVER (PARTITION BY audit_path ORDER BY arrival) > 1 THEN 'duplicate' ELSE 'created' END,
       NULL, event_id, audit_path
FROM accepted
