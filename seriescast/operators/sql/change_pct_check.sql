-- needs: daily_series
SELECT source_id, symbol, time, idx, stated, computed FROM (
    SELECT *,
        CASE WHEN regexp_full_match(regexp_replace(trim(change_text, ' '), '%$', ''),
                                    '[+-]?[0-9]+([.][0-9]+)?')
             THEN CAST(regexp_replace(trim(change_text, ' '), '%$', '') AS DOUBLE) END AS stated,
        CASE WHEN prev <> 0 THEN (cur / prev - 1.0) * 100.0 END AS computed
    FROM (SELECT *,
        CASE WHEN NOT isnan(price) THEN price END AS cur,
        lag(CASE WHEN NOT isnan(price) THEN price END)
            OVER (PARTITION BY source_id, symbol ORDER BY time) AS prev
        FROM daily_series)
) WHERE stated IS NOT NULL AND computed IS NOT NULL AND abs(stated - computed) > 0.01
