SELECT vehicle_id, count(*) AS signal_count, string_agg(DISTINCT signal_type, ',' ORDER BY signal_type) AS signal_types,
       first(signal_id ORDER BY commit_version DESC, signal_id) AS latest_signal_id,
       first(signal_value ORDER BY commit_version DESC, signal_id) AS latest_value,
       max(commit_version) AS latest_version
FROM last_changes WHERE change_type <> 'delete' GROUP BY vehicle_id
