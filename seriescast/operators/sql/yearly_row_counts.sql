-- needs: daily_series
SELECT source_id, symbol, CAST(year(time) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE price IS NOT NULL AND NOT isnan(price)) AS BIGINT) AS n_priced
FROM daily_series GROUP BY ALL
