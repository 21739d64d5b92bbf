SELECT DISTINCT signal_id, commit_version, change_type,
       concat_ws(',',
           CASE WHEN NOT regexp_full_match(signal_id, '[A-Za-z0-9._-]+') THEN 'signal_id' END,
           CASE WHEN NOT regexp_matches(vehicle_id, '[^\pZ\t-\r\x85]') THEN 'vehicle_id' END,
           CASE WHEN NOT regexp_matches(signal_type, '[^\pZ\t-\r\x85]') THEN 'signal_type' END,
           CASE WHEN NOT isfinite(signal_value) THEN 'signal_value' END,
           CASE WHEN commit_version < 0 THEN 'commit_version' END,
           CASE WHEN change_type NOT IN ('insert', 'update_postimage') THEN 'change_type' END,
           CASE WHEN NOT list_bool_and([year(moment AT TIME ZONE 'UTC') BETWEEN 1 AND 9999
                                        FOR moment IN [commit_timestamp, event_timestamp, updated_at]])
                THEN 'timestamps' END) AS errors,
       errors = '' AS publishable
FROM feed_rows
