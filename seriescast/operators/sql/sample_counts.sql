-- needs: sample_frame
SELECT source_id, symbol, s.split,
    CAST(count(*) FILTER (WHERE f.idx > 30 AND f.split = s.split AND keep) AS BIGINT) AS n_samples,
    CAST(count(*) FILTER (WHERE f.idx > 30 AND f.split = s.split AND NOT keep) AS BIGINT) AS n_dropped
FROM sample_frame f, (VALUES ('train'), ('test')) s(split)
GROUP BY source_id, symbol, s.split
