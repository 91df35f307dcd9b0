-- needs: known_quote_lines
SELECT source_id, symbol, CAST(count(*) AS BIGINT) AS n_lines,
    CAST(count(*) - count(DISTINCT (time, price, open, high, low)) AS BIGINT) AS duplicate_lines,
    CAST(count(*) FILTER (WHERE time IS NULL) AS BIGINT) AS missing_time,
    CAST(count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS BIGINT) AS missing_price,
    CAST(count(*) FILTER (WHERE open IS NULL OR isnan(open)) AS BIGINT) AS missing_open,
    CAST(count(*) FILTER (WHERE high IS NULL OR isnan(high)) AS BIGINT) AS missing_high,
    CAST(count(*) FILTER (WHERE low IS NULL OR isnan(low)) AS BIGINT) AS missing_low
FROM known_quote_lines GROUP BY source_id, symbol
