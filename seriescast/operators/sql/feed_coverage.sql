-- needs: daily_series, weekday_counts
SELECT c.source_id, c.symbol, c.first_time, c.last_time, c.n_days, c.n_priced,
    CAST(coalesce(b.weekdays_before, 0) + CASE WHEN isodow(c.last_time) <= 5 THEN 1 ELSE 0 END
         - a.weekdays_before - c.weekday_rows AS BIGINT) AS n_missing_weekdays
FROM (
    SELECT source_id, symbol, min(time) AS first_time, max(time) AS last_time,
        CAST(count(*) AS BIGINT) AS n_days,
        CAST(count(*) FILTER (WHERE price IS NOT NULL AND NOT isnan(price)) AS BIGINT) AS n_priced,
        count(*) FILTER (WHERE isodow(time) <= 5) AS weekday_rows
    FROM daily_series GROUP BY ALL
) c
JOIN weekday_counts a ON a.day = datediff('day', DATE '1970-01-01', c.first_time)
LEFT JOIN weekday_counts b ON b.day = datediff('day', DATE '1970-01-01', c.last_time)
