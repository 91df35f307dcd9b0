-- needs: daily_series
SELECT source_id, symbol, time, price, open, high, low, violation FROM (
    SELECT *, CASE
        WHEN coalesce(ul > uh, false) THEN 'low_above_high'
        WHEN coalesce(up < ul, false) OR coalesce(up > uh, false) THEN 'price_outside'
        WHEN coalesce(uo < ul, false) OR coalesce(uo > uh, false) THEN 'open_outside'
    END AS violation
    FROM (SELECT *,
        CASE WHEN NOT isnan(price) THEN price END AS up,
        CASE WHEN NOT isnan(open) THEN open END AS uo,
        CASE WHEN NOT isnan(high) THEN high END AS uh,
        CASE WHEN NOT isnan(low) THEN low END AS ul
        FROM daily_series)
) WHERE violation IS NOT NULL
