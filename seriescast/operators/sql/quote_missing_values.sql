-- needs: known_quote_lines
SELECT source_id, symbol, column_name, n_lines, n_missing FROM (
    SELECT source_id, symbol, CAST(count(*) AS BIGINT) AS n_lines,
        CAST(count(*) FILTER (WHERE time IS NULL) AS BIGINT) AS m_time,
        CAST(count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS BIGINT) AS m_price,
        CAST(count(*) FILTER (WHERE open IS NULL OR isnan(open)) AS BIGINT) AS m_open,
        CAST(count(*) FILTER (WHERE high IS NULL OR isnan(high)) AS BIGINT) AS m_high,
        CAST(count(*) FILTER (WHERE low IS NULL OR isnan(low)) AS BIGINT) AS m_low
    FROM known_quote_lines GROUP BY source_id, symbol
) UNPIVOT (n_missing FOR column_name IN (m_time AS 'time', m_price AS 'price',
    m_open AS 'open', m_high AS 'high', m_low AS 'low'))
