-- needs: forecasts_in_force, daily_series
SELECT f.forecast_id, f.source_id, f.symbol, f.target_date, f.model, f.predicted,
       d.price AS actual, f.predicted - d.price AS error,
       CASE WHEN d.price <> 0 THEN abs(f.predicted - d.price) / abs(d.price) END AS abs_pct_error
FROM forecasts_in_force f
JOIN daily_series d ON d.source_id = f.source_id AND d.symbol = f.symbol AND d.time = f.target_date
WHERE f.predicted IS NOT NULL AND NOT isnan(f.predicted) AND d.price IS NOT NULL AND NOT isnan(d.price)
