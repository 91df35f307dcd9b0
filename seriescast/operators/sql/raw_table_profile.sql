SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint'
                   WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type,
    column_name NOT IN ('volume_text', 'change_text') AS kept,
    (SELECT CAST(count(*) AS BIGINT) FROM quote_rows) AS n_rows,
    CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'quote_rows')
         AS INTEGER) AS n_columns
FROM information_schema.columns WHERE table_name = 'quote_rows'
