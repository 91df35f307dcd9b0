-- needs: sample_frame
SELECT source_id, symbol, CAST(max(n) AS BIGINT) AS n, CAST(max(t) AS BIGINT) AS t,
    CAST(count(*) FILTER (WHERE role = 'fit') AS BIGINT) AS n_fit,
    CAST(count(*) FILTER (WHERE role = 'validation') AS BIGINT) AS n_validation,
    CAST(count(*) FILTER (WHERE role = 'test') AS BIGINT) AS n_test,
    max(CASE WHEN t > 0 AND idx = n - t + 1 THEN time END) AS first_test_time,
    max(lo) AS lo, max(hi) AS hi
FROM sample_frame GROUP BY source_id, symbol
