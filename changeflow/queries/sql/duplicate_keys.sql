SELECT signal_id,
       CASE WHEN signal_id IS NULL THEN 'null_key' WHEN signal_id = '' THEN 'empty_key'
            WHEN count(*) > 1 THEN 'duplicate_key' END AS reason,
       count(*) AS row_count, min(import_id) AS first_import_id, max(import_id) AS last_import_id
FROM signal_imports GROUP BY signal_id HAVING reason IS NOT NULL
