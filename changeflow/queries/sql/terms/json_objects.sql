-- The delivered or stored texts that are one strict JSON object. DuckDB itself lets trailing commas,
-- bare NaN and repeated names pass.
WITH candidates AS MATERIALIZED (
    SELECT text FROM (SELECT try(decode(body)) AS text FROM deliveries UNION SELECT body FROM audit_records)
    WHERE json_valid(text) AND regexp_matches(text, '^\s*\{')
      AND NOT regexp_matches(regexp_replace(text, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
)
SELECT text, json_keys(text) AS names,
       CASE WHEN json_type(text, '$.payload') = 'OBJECT' THEN json_keys(text, '$.payload') END AS payload_names
FROM candidates
WHERE text NOT IN (
    SELECT text FROM candidates, json_tree(text) AS node GROUP BY text, node.parent, node.key HAVING count(*) > 1
)
