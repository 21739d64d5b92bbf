-- The deliveries with a partition and a valid body.
SELECT * FROM screened WHERE reason IS NULL
