-- needs: sample_frame
SELECT source_id, symbol, time, idx, price, 'price' AS unit, split FROM sample_frame
WHERE price IS NOT NULL AND NOT isnan(price)
