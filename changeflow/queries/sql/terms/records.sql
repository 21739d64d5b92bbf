-- The audit store without foreign files.
SELECT *, regexp_extract(audit_path, '([^/]*)\.json$', 1) AS record_id,
       regexp_extract(audit_path, '(?s)^events/poc_notifications/main/vehicle_signals/(.*/)', 1) AS folder
FROM audit_records
WHERE starts_with(audit_path, 'events/poc_notifications/main/vehicle_signals/') AND ends_with(audit_path, '.json')
