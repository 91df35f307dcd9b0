-- needs: sample_frame
SELECT source_id, symbol,
    min(CASE WHEN split = 'train' AND NOT isnan(price) THEN price END) AS lo,
    max(CASE WHEN split = 'train' AND NOT isnan(price) THEN price END) AS hi,
    CAST(count(*) FILTER (WHERE split = 'train' AND price IS NOT NULL AND NOT isnan(price))
         AS BIGINT) AS n_used
FROM sample_frame GROUP BY ALL
