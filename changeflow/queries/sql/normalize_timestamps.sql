SELECT import_id,
       strftime(event_timestamp AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') AS event_timestamp,
       strftime(updated_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') AS updated_at,
       concat_ws(',', CASE WHEN event_timestamp IS NULL THEN 'event_timestamp' END,
                      CASE WHEN updated_at IS NULL THEN 'updated_at' END) AS errors
FROM imports
