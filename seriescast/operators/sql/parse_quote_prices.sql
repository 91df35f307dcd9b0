-- needs: parsed_quote_lines
SELECT row_id, price, open, high, low FROM parsed_quote_lines
