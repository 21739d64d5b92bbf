SELECT commit_version, count(*) AS event_count, count(audit_path) AS captured_count,
       event_count = captured_count AS is_complete, CASE WHEN is_complete THEN max(created_at) END AS completed_at,
       CAST(sum(event_count - captured_count) OVER (ORDER BY commit_version) AS BIGINT) AS missing_so_far
FROM feed_events LEFT JOIN audit_records ON audit_path = expected_path
GROUP BY commit_version
