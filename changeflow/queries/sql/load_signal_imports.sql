SELECT * FROM (
    SELECT * EXCLUDE (import_id), min(import_id) AS import_id FROM imports
    WHERE regexp_full_match(signal_id, '[A-Za-z0-9._-]+') AND COLUMNS(*) IS NOT NULL
    GROUP BY ALL
)
QUALIFY count(*) OVER (PARTITION BY signal_id) = 1
