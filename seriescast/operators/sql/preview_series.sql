-- needs: daily_series
SELECT source_id, symbol, idx, time, price, open, high, low FROM daily_series WHERE idx <= 20
