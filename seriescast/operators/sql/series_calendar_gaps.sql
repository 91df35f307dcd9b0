-- needs: daily_series
-- Missing weekdays enumerated day by day between consecutive rows, grouped into runs.
WITH pairs AS (
    SELECT source_id, symbol, time, idx,
           lead(time) OVER (PARTITION BY source_id, symbol ORDER BY time) AS next_time
    FROM daily_series
), missing AS (
    SELECT source_id, symbol, idx, CAST(g.d AS DATE) AS day
    FROM pairs, LATERAL (SELECT unnest(generate_series(pairs.time + 1, pairs.next_time - 1,
                                                       INTERVAL 1 DAY)) AS d) g
    WHERE next_time IS NOT NULL AND next_time > time + 1 AND isodow(CAST(g.d AS DATE)) <= 5
)
SELECT source_id, symbol, min(day) AS gap_start, max(day) AS gap_end,
       CAST(count(*) AS INTEGER) AS n_weekdays, idx AS idx_before
FROM missing GROUP BY source_id, symbol, idx
