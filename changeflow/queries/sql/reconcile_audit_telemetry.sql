WITH reports AS (
    SELECT DISTINCT event_id, time_generated, partition_id, sequence_number, duplicate
    FROM processed WHERE event_id IS NOT NULL
), counted AS (
    SELECT id AS event_id,
           (SELECT count(*) FROM records WHERE record_id = id) AS record_count,
           (SELECT count(*) FROM reports WHERE reports.event_id = id AND NOT duplicate) AS created_count,
           (SELECT count(*) FROM reports WHERE reports.event_id = id AND duplicate) AS duplicate_count,
           (SELECT count(*) FROM reports WHERE reports.event_id = id AND duplicate IS NULL) AS unknown_count
    FROM (SELECT record_id AS id FROM records UNION SELECT event_id FROM reports)
)
SELECT *, CASE WHEN record_count = created_count AND record_count > 0 THEN 'ok'
               WHEN record_count > created_count THEN 'unlogged' ELSE 'unstored' END AS status
FROM counted
