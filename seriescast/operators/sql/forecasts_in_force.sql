SELECT forecast_id, source_id, symbol, target_date, model, predicted FROM (
    SELECT *, row_number() OVER (PARTITION BY source_id, symbol, target_date, model
                                 ORDER BY issued_at DESC, forecast_id DESC) AS r
    FROM forecasts) WHERE r = 1
