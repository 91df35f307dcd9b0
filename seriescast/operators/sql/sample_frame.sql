-- needs: daily_series
-- Every daily row with N, T (holdout year 2021), split, scaling range fitted on the
-- whole series, scaled price, the 30-value window x, keep and role.
SELECT *,
    CASE WHEN keep AND split = 'train'
              AND running_train <= floor(m_train * (1.0 - 0.1)) THEN 'fit'
         WHEN keep AND split = 'train' THEN 'validation'
         WHEN keep THEN 'test' END AS role
FROM (
    SELECT *,
        sum(CASE WHEN keep AND split = 'train' THEN 1 ELSE 0 END)
            OVER (PARTITION BY source_id, symbol) AS m_train,
        sum(CASE WHEN keep AND split = 'train' THEN 1 ELSE 0 END)
            OVER (PARTITION BY source_id, symbol ORDER BY time
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_train
    FROM (
        SELECT *,
            CASE WHEN idx > 30 THEN list(scaled) OVER w30 END AS x,
            coalesce(idx > 30 AND scaled IS NOT NULL AND NOT isnan(scaled)
                AND count(CASE WHEN NOT isnan(scaled) THEN 1 END) OVER w30 = 30, false) AS keep
        FROM (
            SELECT *,
                CASE WHEN idx <= n - t THEN 'train' ELSE 'test' END AS split,
                CASE WHEN price IS NULL THEN NULL
                     WHEN isnan(price) THEN price
                     WHEN hi = lo THEN 0.5
                     ELSE (price - lo) / (hi - lo) END AS scaled
            FROM (
                SELECT *,
                    count(*) OVER s AS n,
                    count(CASE WHEN year(time) = 2021 THEN 1 END) OVER s AS t,
                    min(CASE WHEN NOT isnan(price) THEN price END) OVER s AS lo,
                    max(CASE WHEN NOT isnan(price) THEN price END) OVER s AS hi
                FROM daily_series
                WINDOW s AS (PARTITION BY source_id, symbol)
            )
        )
        WINDOW w30 AS (PARTITION BY source_id, symbol ORDER BY time
                       ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
    )
)
