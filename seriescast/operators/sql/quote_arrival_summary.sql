-- needs: late_quote_lines, quarantine_reasons
SELECT b.source_id,
    CAST(date_trunc('month', DATE '1970-01-01'
        + CAST(floor(epoch_us(b.received_at) / 86400000000.0) AS INTEGER)) AS DATE) AS month,
    CAST(count(*) AS BIGINT) AS n_files,
    CAST(count(*) FILTER (WHERE b.kind = 'backfill') AS BIGINT) AS n_backfill,
    CAST(count(*) FILTER (WHERE b.kind = 'monthly') AS BIGINT) AS n_monthly,
    CAST(count(*) FILTER (WHERE b.kind = 'correction') AS BIGINT) AS n_correction,
    CAST(coalesce(sum(q.n_lines), 0) AS BIGINT) AS n_lines,
    CAST(coalesce(sum(l.n_late), 0) AS BIGINT) AS n_late,
    CAST(coalesce(sum(q.n_quarantined), 0) AS BIGINT) AS n_quarantined
FROM quote_batches b
LEFT JOIN (SELECT batch_id, count(*) AS n_lines,
                  count(*) FILTER (WHERE reason IS NOT NULL) AS n_quarantined
           FROM quarantine_reasons GROUP BY batch_id) q ON q.batch_id = b.batch_id
LEFT JOIN (SELECT batch_id, count(*) FILTER (WHERE late) AS n_late
           FROM late_quote_lines GROUP BY batch_id) l ON l.batch_id = b.batch_id
GROUP BY ALL
