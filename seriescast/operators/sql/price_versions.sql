-- needs: clean_quote_lines
-- Each stretch of time in which a day's prices stayed the same.
SELECT source_id, symbol, time,
    CAST(row_number() OVER of_day AS INT) AS version,
    price, open, high, low, batch_id, received_at AS valid_from,
    lead(received_at) OVER of_day AS valid_to
FROM (
    SELECT *, lag(rk) OVER w IS NULL OR price IS DISTINCT FROM lag(price) OVER w
        OR open IS DISTINCT FROM lag(open) OVER w OR high IS DISTINCT FROM lag(high) OVER w
        OR low IS DISTINCT FROM lag(low) OVER w AS changed
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY source_id, symbol, time, received_at
            ORDER BY batch_id DESC, line_no DESC, row_id DESC) AS rk
        FROM clean_quote_lines
    ) WHERE rk = 1
    WINDOW w AS (PARTITION BY source_id, symbol, time ORDER BY received_at)
) WHERE changed
WINDOW of_day AS (PARTITION BY source_id, symbol, time ORDER BY received_at)
