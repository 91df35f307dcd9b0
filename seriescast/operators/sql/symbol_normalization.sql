-- Raw symbol spellings, their canonical code, whether it is known, and line counts.
SELECT raw_symbol, canonical,
       canonical IN (SELECT symbol FROM instruments) AS known, n_lines
FROM (SELECT symbol AS raw_symbol, upper(trim(symbol, ' ')) AS canonical,
             count(*) AS n_lines
      FROM quote_rows GROUP BY symbol)
