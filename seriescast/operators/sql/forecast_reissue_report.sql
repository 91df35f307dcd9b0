SELECT source_id, symbol, target_date, model, CAST(count(*) AS BIGINT) AS n_issues,
    min(issued_at) AS first_issued_at, max(issued_at) AS last_issued_at,
    arg_min_null(predicted, (issued_at, forecast_id)) AS first_predicted,
    arg_max_null(predicted, (issued_at, forecast_id)) AS last_predicted
FROM forecasts GROUP BY ALL HAVING count(*) > 1
