WITH stored AS (SELECT record_id AS event_id, count(*) AS copies, min(audit_path) AS first_path FROM records GROUP BY 1)
SELECT event_id,
       CASE WHEN event_id = 'vehicle_signals-__kafka_smoke__-v0-insert' THEN 'probe'
            WHEN expected_path IS NULL THEN 'unexpected' WHEN copies IS NULL THEN 'missing'
            WHEN copies > 1 THEN 'multiple' WHEN first_path <> expected_path THEN 'misplaced' ELSE 'ok' END AS status,
       coalesce(copies, 0) AS record_count, expected_path, first_path
FROM feed_events FULL JOIN stored USING (event_id)
