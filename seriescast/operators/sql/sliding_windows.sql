-- needs: sample_frame
SELECT source_id, symbol, idx, time, split, x, scaled AS y FROM sample_frame WHERE keep
