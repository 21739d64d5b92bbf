-- The raw extract with its times read as instants.
SELECT signal_id, vehicle_id, signal_type, signal_value, times[1] AS event_timestamp, times[2] AS updated_at, import_id
FROM (
    SELECT *,
           [CASE WHEN regexp_full_match(written, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?'
                                                 || '(Z|[+-]((0\d|1[0-3]):[0-5]\d|14:00))')
                      AND written >= '0001' THEN TRY_CAST(written AS TIMESTAMPTZ) END
            FOR written IN [event_timestamp, updated_at]] AS times
    FROM signal_imports
)
