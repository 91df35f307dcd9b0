-- needs: daily_series
SELECT symbol, time, n_feeds, min_price, max_price, median_price,
       CASE WHEN median_price <> 0
            THEN (max_price - min_price) / median_price * 100.0 END AS spread_pct
FROM (
    SELECT symbol, time, CAST(max(n) AS BIGINT) AS n_feeds, min(price) AS min_price,
        max(price) AS max_price,
        (min(price) FILTER (WHERE rk = (n + 1) // 2)
            + min(price) FILTER (WHERE rk = n // 2 + 1)) / 2.0 AS median_price
    FROM (
        SELECT symbol, time, price,
            row_number() OVER (PARTITION BY symbol, time ORDER BY price) AS rk,
            count(*) OVER (PARTITION BY symbol, time) AS n
        FROM daily_series WHERE price IS NOT NULL AND NOT isnan(price)
    ) GROUP BY symbol, time
)
