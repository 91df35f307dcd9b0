-- needs: sample_frame
SELECT source_id, symbol, idx, role FROM sample_frame WHERE role IN ('fit', 'validation')
