SELECT commit_version, max(commit_timestamp) AS commit_timestamp,
       count(*) FILTER (change_type = 'insert') AS inserted_count,
       count(DISTINCT signal_id) FILTER (change_type IN ('update_preimage', 'update_postimage')) AS updated_count,
       count(*) FILTER (change_type = 'delete') AS deleted_count,
       CASE inserted_count + updated_count + deleted_count
            WHEN inserted_count THEN 'insert' WHEN updated_count THEN 'update' WHEN deleted_count THEN 'delete'
            ELSE 'merge' END AS operation
FROM changes GROUP BY commit_version
