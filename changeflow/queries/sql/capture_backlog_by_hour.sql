WITH waits AS (
    SELECT epoch_us(commit_timestamp) // 3600000000 AS committed,
           CASE WHEN created_at IS NOT NULL THEN epoch_us(greatest(created_at, commit_timestamp)) // 3600000000 END
               AS captured
    FROM feed_events LEFT JOIN audit_records ON audit_path = expected_path
), calendar AS (
    SELECT unnest(generate_series(min(committed), max(greatest(committed, captured)))) AS this FROM waits
)
SELECT to_timestamp(this * 3600) AS hour_start,
       (SELECT count(*) FROM waits WHERE committed = this) AS committed_count,
       (SELECT count(*) FROM waits WHERE captured = this) AS captured_count,
       (SELECT count(*) FROM waits WHERE committed <= this AND coalesce(captured > this, true)) AS backlog_count
FROM calendar
