-- How a message spells each signal value.
SELECT signal_value,
       CASE WHEN isnan(signal_value) THEN '"NaN"'
            WHEN isinf(signal_value) THEN CASE WHEN signal_value > 0 THEN '"Infinity"' ELSE '"-Infinity"' END
            WHEN signal_value = 0 OR (abs(signal_value) >= 1e-3 AND abs(signal_value) < 1e7)
                THEN CAST(signal_value AS VARCHAR)
            ELSE regexp_replace(
                [text FOR text IN [printf('%.*e', digits, signal_value) FOR digits IN range(1, 17)]
                      IF TRY_CAST(text AS DOUBLE) = signal_value][1],
                'e\+?(-?)0*', 'E\1') END AS wire_value
FROM (SELECT signal_value FROM signal_changes UNION SELECT signal_value FROM vehicle_signals)
