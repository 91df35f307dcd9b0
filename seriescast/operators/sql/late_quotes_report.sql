-- needs: late_quote_lines
SELECT source_id, symbol, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS n_late,
       max(CASE WHEN kind <> 'backfill' THEN delay_days END) AS max_delay_days
FROM late_quote_lines GROUP BY source_id, symbol
