-- needs: sample_frame
SELECT source_id, symbol, CAST(count(*) AS BIGINT) AS n,
    CASE WHEN count(*) >= 2 AND var_pop(u) <> 0 THEN covar_pop(u, y) / var_pop(u) END AS slope,
    CASE WHEN count(*) >= 2 AND var_pop(u) <> 0
         THEN avg(y) - covar_pop(u, y) / var_pop(u) * avg(u) END AS intercept
FROM (SELECT source_id, symbol, x[30] AS u, scaled AS y FROM sample_frame
      WHERE role IN ('fit', 'validation'))
GROUP BY source_id, symbol
