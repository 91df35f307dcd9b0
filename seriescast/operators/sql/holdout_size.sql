-- needs: daily_series
SELECT source_id, symbol, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE year(time) = 2021) AS BIGINT) AS t
FROM daily_series GROUP BY ALL
