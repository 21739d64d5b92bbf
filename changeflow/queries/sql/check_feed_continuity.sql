WITH chained AS (
    SELECT *,
           last_value(CASE WHEN change_type <> 'update_preimage'
                           THEN {kind: change_type, version: commit_version, value: signal_value} END IGNORE NULLS)
               OVER (PARTITION BY signal_id ORDER BY feed_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS previous
    FROM changes
)
SELECT signal_id, commit_version, change_type,
       CASE WHEN change_type = 'insert' THEN CASE WHEN previous.kind <> 'delete' THEN 'insert_of_live_key' END
            WHEN previous.kind = 'delete' THEN 'change_of_deleted_key'
            WHEN previous.value <> signal_value THEN 'value_mismatch' END AS problem,
       signal_value, previous.version AS previous_version, previous.value AS previous_value
FROM chained WHERE change_type <> 'update_postimage' AND problem IS NOT NULL
