SELECT commit_date, change_type, count(*) AS delivery_count, count(DISTINCT audit_path) AS captured_count,
       delivery_count - captured_count AS duplicate_count
FROM accepted GROUP BY commit_date, change_type
