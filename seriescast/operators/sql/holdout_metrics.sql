-- Included body: metrics per series and unit over a CTE scored(source_id, symbol, y, p, lo, hi).
SELECT source_id, symbol, unit, CAST(count(*) AS BIGINT) AS n, avg((yy - pp) * (yy - pp)) AS mse,
    avg(abs(yy - pp) / greatest(abs(yy), 2.220446049250313e-16)) AS mape,
    1.0 - avg(abs(yy - pp) / greatest(abs(yy), 2.220446049250313e-16)) AS accuracy,
    CASE WHEN count(*) < 2 THEN NULL
         WHEN var_pop(yy) = 0 THEN CASE WHEN avg((yy - pp) * (yy - pp)) = 0 THEN 1.0 ELSE 0.0 END
         ELSE 1.0 - avg((yy - pp) * (yy - pp)) / var_pop(yy) END AS r2
FROM (
    SELECT source_id, symbol, 'scaled' AS unit, y AS yy, p AS pp FROM scored
    UNION ALL
    SELECT source_id, symbol, 'price', y * (hi - lo) + lo, p * (hi - lo) + lo FROM scored
) GROUP BY source_id, symbol, unit
