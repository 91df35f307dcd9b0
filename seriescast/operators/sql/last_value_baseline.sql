-- needs: sample_frame
WITH scored AS (
    SELECT source_id, symbol, scaled AS y, x[30] AS p, lo, hi FROM sample_frame WHERE role = 'test'
)
{{holdout_metrics}}
