-- needs: daily_series
SELECT source_id, symbol, time, idx, log_return,
    CAST(count(log_return) OVER w AS BIGINT) AS n_returns,
    stddev_samp(log_return) OVER w AS volatility
FROM (
    SELECT source_id, symbol, time, idx,
        CASE WHEN prev > 0 AND cur > 0 THEN ln(cur / prev) END AS log_return
    FROM (SELECT *, CASE WHEN NOT isnan(price) THEN price END AS cur,
                 lag(CASE WHEN NOT isnan(price) THEN price END)
                     OVER (PARTITION BY source_id, symbol ORDER BY time) AS prev
          FROM daily_series)
)
WINDOW w AS (PARTITION BY source_id, symbol ORDER BY time ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
