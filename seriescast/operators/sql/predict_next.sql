-- needs: sample_frame
WITH model AS (
    SELECT source_id, symbol,
        covar_pop(u, y) / var_pop(u) AS slope,
        avg(y) - covar_pop(u, y) / var_pop(u) * avg(u) AS intercept
    FROM (SELECT source_id, symbol, x[30] AS u, scaled AS y FROM sample_frame
          WHERE role IN ('fit', 'validation'))
    GROUP BY source_id, symbol HAVING count(*) >= 2 AND var_pop(u) <> 0
), pred AS (
    SELECT f.source_id, f.symbol, f.idx, f.time, f.scaled AS y,
           m.intercept + m.slope * f.x[30] AS prediction, f.lo, f.hi
    FROM sample_frame f JOIN model m USING (source_id, symbol) WHERE f.role = 'test'
)
SELECT source_id, symbol, idx, time, y, prediction,
    CASE WHEN hi = lo THEN lo ELSE y * (hi - lo) + lo END AS y_price,
    CASE WHEN hi = lo THEN lo ELSE prediction * (hi - lo) + lo END AS prediction_price
FROM pred
