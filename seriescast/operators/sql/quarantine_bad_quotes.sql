-- needs: quarantine_reasons
SELECT row_id, batch_id, line_no, source_id, symbol, date_text, price_text, reason
FROM quarantine_reasons WHERE reason IS NOT NULL
