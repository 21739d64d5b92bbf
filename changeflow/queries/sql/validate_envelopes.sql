SELECT delivery_id, event_id, errors, flaw AS first_error, errors = '' AS is_valid
FROM screened WHERE decode_error IS NULL
