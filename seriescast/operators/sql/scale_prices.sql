-- needs: sample_frame
SELECT source_id, symbol, time, idx, split, price, scaled FROM sample_frame
