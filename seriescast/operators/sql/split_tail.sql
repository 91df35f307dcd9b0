-- needs: sample_frame
SELECT source_id, symbol, time, idx, price, split FROM sample_frame
