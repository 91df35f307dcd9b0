-- needs: sample_frame
SELECT source_id, symbol, time, idx, price, idx <= n - t AS is_context
FROM sample_frame WHERE idx > n - t - 30
