-- needs: sample_frame
SELECT source_id, symbol, idx, scaled,
    CASE WHEN hi = lo THEN CASE WHEN isnan(scaled) THEN scaled WHEN scaled IS NOT NULL THEN lo END
         ELSE scaled * (hi - lo) + lo END AS price_back
FROM sample_frame
