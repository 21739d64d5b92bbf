WITH chosen AS (FROM feed_rows WHERE commit_date BETWEEN DATE '2026-03-04' AND DATE '2026-03-06')
SELECT event_id, commit_version, message_key, message_value
FROM feed_events JOIN wire_envelopes USING (event_id)
WHERE origin = 'feed'
  AND commit_version BETWEEN (SELECT min(commit_version) FROM chosen) AND (SELECT max(commit_version) FROM chosen)
