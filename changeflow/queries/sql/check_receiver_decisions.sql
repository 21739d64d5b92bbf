SELECT delivery_id, partition_id, sequence_number, screened.event_id, reason,
       CASE WHEN count(kind) = 0 THEN 'not_logged'
            WHEN reason IS NOT NULL THEN if(bool_or(kind <> 'rejected'), 'processed_invalid', 'agreed')
            WHEN bool_or(kind = 'rejected') THEN 'rejected_valid'
            WHEN bool_or(logged.event_id <> screened.event_id) THEN 'other_event' ELSE 'agreed' END AS finding
FROM screened LEFT JOIN logged USING (partition_id, sequence_number)
GROUP BY 1, 2, 3, 4, 5
