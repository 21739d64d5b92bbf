SELECT commit_version, max(commit_timestamp) AS commit_timestamp, count(DISTINCT signal_id) AS key_count
FROM feed_rows GROUP BY commit_version ORDER BY commit_version DESC LIMIT 1
