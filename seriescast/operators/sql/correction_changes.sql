-- needs: clean_quote_lines
WITH per_file AS (
    SELECT source_id, symbol, time, batch_id, received_at,
           arg_max_null(price, (line_no, row_id)) AS last_price
    FROM clean_quote_lines GROUP BY ALL
), prior AS (
    SELECT source_id, symbol, time, batch_id,
        lag(last_price) OVER w AS old_price,
        lag(batch_id) OVER w IS NOT NULL AS has_prev
    FROM per_file
    WINDOW w AS (PARTITION BY source_id, symbol, time ORDER BY received_at, batch_id)
)
SELECT c.batch_id, c.line_no, c.source_id, c.symbol, c.time,
       CASE WHEN p.has_prev THEN p.old_price END AS old_price, c.price AS new_price,
       CASE WHEN p.has_prev THEN 'revised' ELSE 'new_day' END AS change
FROM clean_quote_lines c JOIN prior p USING (source_id, symbol, time, batch_id)
WHERE c.kind = 'correction' AND (NOT p.has_prev OR c.price IS DISTINCT FROM p.old_price)
