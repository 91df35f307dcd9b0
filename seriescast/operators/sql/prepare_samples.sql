-- needs: sample_frame
SELECT source_id, symbol, idx, time, role, x, scaled AS y, lo, hi FROM sample_frame WHERE keep
