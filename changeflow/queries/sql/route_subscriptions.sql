SELECT subscriber, event_id, signal_id AS message_key, changes.change_type,
       count(*) AS rule_count, min(rule_id) AS first_rule_id
FROM changes JOIN subscription_rules AS wanted
  ON coalesce(wanted.change_type = changes.change_type, true)
 AND coalesce(wanted.signal_type = changes.signal_type, true)
 AND coalesce(starts_with(vehicle_id, vehicle_prefix), true)
 AND (min_value IS NULL OR (signal_value >= min_value AND NOT isnan(signal_value) AND NOT isnan(min_value)))
 AND (max_value IS NULL OR (signal_value <= max_value AND NOT isnan(signal_value) AND NOT isnan(max_value)))
WHERE changes.change_type <> 'update_preimage'
GROUP BY ALL
