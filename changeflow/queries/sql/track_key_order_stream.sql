SELECT delivery_id, event_id, primary_key, commit_version,
       max(commit_version) OVER (
           PARTITION BY primary_key ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS highest_before,
       CASE WHEN highest_before > commit_version THEN 'stale' WHEN highest_before = commit_version THEN 'repeat'
            ELSE 'advance' END AS order_status
FROM accepted
