WITH days AS (
    SELECT *, count(*) OVER span AS change_count, arg_min(change_type, feed_order) OVER span <> 'insert' AS existed
    FROM changes WHERE change_type <> 'update_preimage'
    WINDOW span AS (PARTITION BY signal_id, commit_date)
    QUALIFY feed_order = max(feed_order) OVER span
)
SELECT commit_date, signal_id, vehicle_id, signal_type, signal_value, event_timestamp, updated_at,
       CASE WHEN NOT existed THEN 'insert' WHEN change_type = 'delete' THEN 'delete' ELSE 'update' END AS net_change,
       commit_version, change_count
FROM days WHERE existed OR change_type <> 'delete'
