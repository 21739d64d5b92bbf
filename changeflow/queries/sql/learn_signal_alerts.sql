WITH readings AS (
    SELECT *, commit_timestamp < TIMESTAMPTZ '2026-03-08 00:00:00+00' AS trains
    FROM feed_events WHERE isfinite(signal_value)
), centres AS (
    SELECT signal_type, list(signal_value ORDER BY signal_value) AS sorted, sorted[(count(*) + 1) // 2] AS centre
    FROM readings WHERE trains GROUP BY signal_type
), ranges AS (
    SELECT signal_type, centre,
           1.4826e0 * list_sort([abs(reading - centre) FOR reading IN sorted])[(len(sorted) + 1) // 2] AS spread
    FROM centres
)
SELECT event_id, signal_type, signal_value, centre, spread, abs(signal_value - centre) / nullif(spread, 0) AS score,
       coalesce(score > 3.5, false) AS is_alert
FROM readings LEFT JOIN ranges USING (signal_type) WHERE NOT trains
