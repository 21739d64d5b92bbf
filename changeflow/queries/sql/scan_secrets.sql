WITH texts AS (
    SELECT 'deliveries' AS source_table, CAST(delivery_id AS VARCHAR) AS row_id,
           coalesce(try(decode(body)), CAST(body AS VARCHAR)) AS text
    FROM deliveries
    UNION ALL
    SELECT 'audit_records', audit_path, body FROM audit_records
)
SELECT source_table, row_id,
       concat_ws(',',
           CASE WHEN regexp_matches(text, '(?i)SharedAccessKey[\pZ\t-\r\x85]*=') THEN '1' END,
           CASE WHEN text ILIKE '%SharedAccessSignature%' THEN '2' END,
           CASE WHEN text ILIKE '%Endpoint=sb://%' THEN '3' END,
           CASE WHEN regexp_matches(text, '(?i)AccountKey[\pZ\t-\r\x85]*=') THEN '4' END,
           CASE WHEN text ILIKE '%sasl.jaas.config%' THEN '5' END,
           CASE WHEN text ILIKE '%kafka.sasl%' THEN '6' END,
           CASE WHEN regexp_matches(text, '(?i)client[_-]?secret') THEN '7' END,
           CASE WHEN regexp_matches(text, '(?i)sas[_-]?token') THEN '8' END) AS matched_patterns
FROM texts WHERE matched_patterns <> ''
