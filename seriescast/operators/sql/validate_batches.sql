-- needs: quarantine_reasons
SELECT b.batch_id, b.source_id, b.kind, CAST(coalesce(l.n_lines, 0) AS BIGINT) AS n_lines,
       b.declared_lines, b.declared_lines = coalesce(l.n_lines, 0) + 1 AS count_ok,
       CAST(coalesce(l.n_unknown_symbol, 0) AS BIGINT) AS n_unknown_symbol,
       CAST(coalesce(l.n_bad_date, 0) AS BIGINT) AS n_bad_date,
       CAST(coalesce(l.n_bad_price, 0) AS BIGINT) AS n_bad_price
FROM quote_batches b LEFT JOIN (
    SELECT batch_id, count(*) AS n_lines,
           count(*) FILTER (WHERE reason = 'unknown_symbol') AS n_unknown_symbol,
           count(*) FILTER (WHERE reason IN ('bad_date', 'missing_date')) AS n_bad_date,
           count(*) FILTER (WHERE reason IN ('bad_price', 'missing_price')) AS n_bad_price
    FROM quarantine_reasons GROUP BY batch_id
) l ON l.batch_id = b.batch_id
