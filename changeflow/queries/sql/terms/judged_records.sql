-- The records with their decoded bodies.
SELECT *, CASE WHEN text IS NULL THEN 'malformed' ELSE fault END AS decode_error, coalesce(decode_error, flaw) AS reason
FROM records LEFT JOIN verdicts ON text = body
