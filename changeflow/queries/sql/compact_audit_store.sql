SELECT folder, count(*) AS record_count, CAST(sum(strlen(body)) AS BIGINT) AS body_bytes,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM records GROUP BY folder
