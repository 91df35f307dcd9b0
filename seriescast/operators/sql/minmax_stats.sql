-- needs: daily_series
SELECT source_id, symbol, min(CASE WHEN NOT isnan(price) THEN price END) AS lo,
       max(CASE WHEN NOT isnan(price) THEN price END) AS hi,
       CAST(count(*) FILTER (WHERE price IS NOT NULL AND NOT isnan(price)) AS BIGINT) AS n_used
FROM daily_series GROUP BY ALL
