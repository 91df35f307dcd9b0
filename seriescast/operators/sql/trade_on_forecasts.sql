-- needs: scored_forecasts, daily_series
SELECT source_id, symbol, model, CAST(count(*) AS BIGINT) AS n,
    CAST(count(*) FILTER (WHERE held) AS BIGINT) AS n_held,
    avg(CASE WHEN held = (actual > last) THEN 1.0 ELSE 0.0 END) AS hit_rate,
    product(kept) - 1 AS model_return, product(growth) - 1 AS hold_return,
    max(1 - value / greatest(1.0, peak)) AS max_drawdown
FROM (
    SELECT *, max(value) OVER (PARTITION BY source_id, symbol, model ORDER BY target_date) AS peak
    FROM (
        SELECT *, product(kept) OVER (PARTITION BY source_id, symbol, model ORDER BY target_date) AS value
        FROM (
            SELECT s.*, d.price AS last, s.predicted > d.price AS held, s.actual / d.price AS growth,
                CASE WHEN s.predicted > d.price THEN s.actual / d.price ELSE 1.0 END AS kept
            FROM scored_forecasts s
            ASOF JOIN (SELECT * FROM daily_series WHERE price IS NOT NULL AND NOT isnan(price)) d
                ON d.source_id = s.source_id AND d.symbol = s.symbol AND s.target_date > d.time
            WHERE d.price > 0
        )
    )
) GROUP BY source_id, symbol, model
