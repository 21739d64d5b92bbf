-- For each JSON object, its decoding fault, its reason and, if it decodes, its members.
SELECT text, fault, coalesce(fault, nullif(split_part(errors, ',', 1), '')) AS flaw, envelopes.* EXCLUDE (text)
FROM (SELECT text, fault FROM decoded) LEFT JOIN envelopes USING (text)
