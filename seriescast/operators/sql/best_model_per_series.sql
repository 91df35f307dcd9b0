-- needs: scored_forecasts
WITH m AS (
    SELECT source_id, symbol, model, CAST(count(*) AS BIGINT) AS n,
        avg((actual - predicted) * (actual - predicted)) AS mse,
        avg(abs(actual - predicted) / greatest(abs(actual), 2.220446049250313e-16)) AS mape
    FROM scored_forecasts GROUP BY source_id, symbol, model
)
SELECT source_id, symbol, model, mse, n, n_models FROM (
    SELECT *, row_number() OVER (PARTITION BY source_id, symbol
                                 ORDER BY mse, mape, CAST(model AS BLOB)) AS r,
              CAST(count(*) OVER (PARTITION BY source_id, symbol) AS BIGINT) AS n_models
    FROM m) WHERE r = 1
