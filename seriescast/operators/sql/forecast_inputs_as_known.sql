-- needs: clean_quote_lines, daily_series
-- For every forecast, the daily series rebuilt from the lines received by then.
SELECT f.forecast_id, f.source_id, f.symbol, f.target_date, f.issued_at,
    CAST(count(w.time) AS INT) AS n_known, max(w.time) AS last_time,
    coalesce(list(w.price ORDER BY w.time) FILTER (WHERE w.time IS NOT NULL), []) AS x,
    CAST(count(*) FILTER (WHERE w.time IS NOT NULL AND w.price IS DISTINCT FROM d.price) AS INT) AS n_revised
FROM (SELECT *, row_number() OVER () AS place FROM forecasts) f
LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY place ORDER BY time DESC) AS back
    FROM (
        SELECT g.place, l.source_id, l.symbol, l.time, l.price, row_number() OVER (
            PARTITION BY g.place, l.time
            ORDER BY l.received_at DESC, l.batch_id DESC, l.line_no DESC, l.row_id DESC) AS rn
        FROM (SELECT *, row_number() OVER () AS place FROM forecasts) g
        JOIN clean_quote_lines l ON l.source_id = g.source_id AND l.symbol = g.symbol
            AND l.received_at <= g.issued_at AND l.time < g.target_date
    ) WHERE rn = 1
) w ON w.place = f.place AND w.back <= 30
LEFT JOIN daily_series d ON d.source_id = w.source_id AND d.symbol = w.symbol AND d.time = w.time
GROUP BY f.place, f.forecast_id, f.source_id, f.symbol, f.target_date, f.issued_at
