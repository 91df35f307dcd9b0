-- needs: clean_quote_lines
SELECT source_id, symbol, time, price, open, high, low,
    CAST(row_number() OVER (PARTITION BY source_id, symbol
        ORDER BY time, received_at, batch_id, line_no, row_id) AS BIGINT) AS idx
FROM clean_quote_lines
