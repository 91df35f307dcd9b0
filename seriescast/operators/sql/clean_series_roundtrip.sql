-- needs: daily_series
SELECT source_id, symbol, time, price, open, high, low, batch_id, idx FROM daily_series
