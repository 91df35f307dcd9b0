-- needs: parsed_quote_lines
SELECT row_id, date_text, time FROM parsed_quote_lines
