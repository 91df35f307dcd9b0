-- needs: daily_series
-- Median usable price of all feeds per instrument and day.
SELECT symbol, time, median(price) AS price FROM daily_series
WHERE price IS NOT NULL AND NOT isnan(price) GROUP BY symbol, time
