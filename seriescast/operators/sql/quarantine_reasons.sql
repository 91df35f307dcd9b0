-- needs: parsed_quote_lines
-- Every raw line with the first check it fails (null when it passes).
SELECT q.row_id, q.batch_id, q.line_no, q.source_id, q.symbol, q.date_text, q.price_text,
    CASE WHEN p.symbol NOT IN (SELECT symbol FROM instruments) THEN 'unknown_symbol'
         WHEN q.date_text IS NOT NULL AND p.time IS NULL THEN 'bad_date'
         WHEN q.date_text IS NULL OR q.date_text = '' THEN 'missing_date'
         WHEN q.price_text IS NOT NULL AND q.price_text <> '' AND p.price IS NULL THEN 'bad_price'
         WHEN q.price_text IS NULL OR q.price_text = '' OR isnan(p.price) THEN 'missing_price'
    END AS reason
FROM quote_rows q
JOIN parsed_quote_lines p ON p.row_id = q.row_id
