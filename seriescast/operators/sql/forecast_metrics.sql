-- needs: scored_forecasts
SELECT source_id, symbol, model, CAST(count(*) AS BIGINT) AS n,
    avg((actual - predicted) * (actual - predicted)) AS mse,
    avg(abs(actual - predicted) / greatest(abs(actual), 2.220446049250313e-16)) AS mape,
    1.0 - avg(abs(actual - predicted) / greatest(abs(actual), 2.220446049250313e-16)) AS accuracy,
    CASE WHEN count(*) < 2 THEN NULL
         WHEN var_pop(actual) = 0
         THEN CASE WHEN avg((actual - predicted) * (actual - predicted)) = 0 THEN 1.0 ELSE 0.0 END
         ELSE 1.0 - avg((actual - predicted) * (actual - predicted)) / var_pop(actual) END AS r2
FROM scored_forecasts GROUP BY source_id, symbol, model
