-- Weekdays in [0, n) counted in days since 1970-01-01 (a Thursday): day numbers and
-- the count of Monday-to-Friday dates before each, for the years the data can hold.
SELECT d AS day, CAST(sum(CASE WHEN isodow(DATE '1970-01-01' + CAST(d AS INTEGER)) <= 5
                          THEN 1 ELSE 0 END) OVER (ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING
                          AND 1 PRECEDING) AS BIGINT) AS weekdays_before
FROM range(0, 40000) r(d)
