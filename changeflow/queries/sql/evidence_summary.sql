WITH checks AS (
    SELECT kind AS check_name, count(verdict) AS checked_count, count(*) FILTER (verdict <> 'passed') AS failed_count,
           NULL AS duplicates, avg(latency_ms) AS mean_latency_ms, max(latency_ms) AS max_latency_ms
    FROM (VALUES ('insert'), ('update_postimage')) AS kinds(kind) LEFT JOIN verify_change_proofs ON change_type = kind
    GROUP BY kind
    UNION ALL
    SELECT 'restart', count(*), count(*) FILTER (verdict <> 'passed'), coalesce(sum(duplicate_count), 0), NULL, NULL
    FROM verify_publisher_restarts
    UNION ALL
    SELECT 'replay', count(*), count(*) FILTER (verdict <> 'passed'), coalesce(sum(duplicate_count), 0), NULL, NULL
    FROM verify_replays
    UNION ALL
    SELECT 'secrets', (SELECT count(*) FROM deliveries) + (SELECT count(*) FROM audit_records), count(*),
           NULL, NULL, NULL
    FROM scan_secrets
)
SELECT check_name, CAST(checked_count AS BIGINT) AS checked_count, CAST(failed_count AS BIGINT) AS failed_count,
       failed_count = 0 AS passed, CAST(duplicates AS BIGINT) AS duplicate_observations, mean_latency_ms, max_latency_ms
FROM (FROM checks UNION ALL SELECT 'overall', sum(checked_count), sum(failed_count), NULL, NULL, NULL FROM checks)
