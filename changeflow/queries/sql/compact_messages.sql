SELECT vehicle_id AS message_key,
       concat('{"_change_type":', to_json(change_type), ',"_commit_version":', commit_version,
              ',"_commit_timestamp":', strftime(commit_timestamp AT TIME ZONE 'UTC', '"%Y-%m-%dT%H:%M:%S.%gZ"'),
              ',"vehicle_id":', to_json(vehicle_id), ',"signal_id":', to_json(signal_id),
              ',"signal_value":', wire_value, '}') AS message_value
FROM feed_rows JOIN wire_numbers USING (signal_value)
