-- The publishable changes, with the reason for which a receiver would refuse each.
SELECT *,
       CASE WHEN NOT isfinite(signal_value) THEN 'types'
            WHEN NOT regexp_full_match(signal_id, '[A-Za-z0-9._-]+') THEN 'primary_key'
            WHEN commit_version < 0 THEN 'commit_version'
            WHEN NOT regexp_matches(vehicle_id, '[^\pZ\t-\r\x85]') THEN 'vehicle_id'
            WHEN NOT regexp_matches(signal_type, '[^\pZ\t-\r\x85]') THEN 'signal_type' END AS refusal
FROM changes WHERE change_type IN ('insert', 'update_postimage')
