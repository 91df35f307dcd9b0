-- needs: known_quote_lines
SELECT source_id, symbol, time, price, open, high, low, CAST(count(*) AS BIGINT) AS copies
FROM known_quote_lines
GROUP BY source_id, symbol, time, price, open, high, low
HAVING count(*) > 1
