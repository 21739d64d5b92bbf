SELECT feed_events.commit_date, feed_events.change_type, count(*) AS message_count,
       count(DISTINCT event_id) FILTER (refusal IS NULL) AS captured_count,
       count(*) FILTER (refusal IS NULL) - captured_count AS duplicate_count,
       count(refusal) AS rejected_count,
       count(DISTINCT event_id) FILTER (refusal IS NOT NULL) AS missing_count
FROM feed_rows JOIN feed_events USING (event_id)
GROUP BY feed_events.commit_date, feed_events.change_type
