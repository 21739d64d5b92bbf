SELECT * FROM (
    SELECT DISTINCT audit_path, 'removed' AS side FROM audit_listing ANTI JOIN audit_records USING (audit_path)
    UNION ALL
    SELECT audit_path, 'added' FROM audit_records ANTI JOIN audit_listing USING (audit_path)
)
WHERE starts_with(audit_path, 'events/poc_notifications/main/vehicle_signals/')
