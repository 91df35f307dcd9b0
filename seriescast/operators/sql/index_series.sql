-- needs: daily_series
SELECT source_id, symbol, time, idx FROM daily_series
