-- needs: scored_forecasts
SELECT source_id, symbol, model, CAST(date_trunc('month', target_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS n, avg(error * error) AS mse,
       avg(abs_pct_error) AS mean_abs_pct_error
FROM scored_forecasts GROUP BY ALL
