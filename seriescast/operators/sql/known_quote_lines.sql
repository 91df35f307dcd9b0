-- needs: parsed_quote_lines
-- Parsed lines of known instruments, null times included.
SELECT * FROM parsed_quote_lines
WHERE symbol IN (SELECT symbol FROM instruments)
