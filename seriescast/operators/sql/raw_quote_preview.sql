-- The first ten data lines of every delivered file, raw.
SELECT batch_id, line_no, row_id, source_id, symbol, date_text, price_text, open_text,
       high_text, low_text, volume_text, change_text
FROM (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY line_no, row_id) AS r
      FROM quote_rows)
WHERE r <= 10
