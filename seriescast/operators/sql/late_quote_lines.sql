-- needs: clean_quote_lines
-- Clean lines with whole days from the quote day (UTC midnight) to arrival, and lateness.
SELECT *, delay_days > 40 AND kind <> 'backfill' AS late FROM (
    SELECT *, CAST(floor((epoch_us(received_at)
        - CAST(datediff('day', DATE '1970-01-01', time) AS BIGINT) * 86400000000)
        / 86400000000.0) AS INTEGER) AS delay_days
    FROM clean_quote_lines)
