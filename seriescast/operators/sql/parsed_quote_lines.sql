-- Raw quote lines with canonical symbol and leniently parsed date and prices.
SELECT
    q.row_id, q.batch_id, q.line_no, q.source_id,
    upper(trim(q.symbol, ' ')) AS symbol,
    q.date_text, q.price_text, q.change_text,
    CASE WHEN regexp_full_match(q.date_text, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
         THEN CAST(try_strptime(q.date_text, '%m/%d/%Y') AS DATE) END AS time,
    CASE WHEN q.price_text = 'NaN' THEN CAST('NaN' AS DOUBLE)
         WHEN regexp_full_match(replace(q.price_text, ',', ''), '[+-]?[0-9]+([.][0-9]+)?')
         THEN CAST(replace(q.price_text, ',', '') AS DOUBLE) END AS price,
    CASE WHEN q.open_text = 'NaN' THEN CAST('NaN' AS DOUBLE)
         WHEN regexp_full_match(replace(q.open_text, ',', ''), '[+-]?[0-9]+([.][0-9]+)?')
         THEN CAST(replace(q.open_text, ',', '') AS DOUBLE) END AS open,
    CASE WHEN q.high_text = 'NaN' THEN CAST('NaN' AS DOUBLE)
         WHEN regexp_full_match(replace(q.high_text, ',', ''), '[+-]?[0-9]+([.][0-9]+)?')
         THEN CAST(replace(q.high_text, ',', '') AS DOUBLE) END AS high,
    CASE WHEN q.low_text = 'NaN' THEN CAST('NaN' AS DOUBLE)
         WHEN regexp_full_match(replace(q.low_text, ',', ''), '[+-]?[0-9]+([.][0-9]+)?')
         THEN CAST(replace(q.low_text, ',', '') AS DOUBLE) END AS low
FROM quote_rows q
