-- needs: known_quote_lines
-- Lines of known instruments with a valid date, with their file's arrival and kind.
SELECT k.*, b.received_at, b.kind
FROM known_quote_lines k JOIN quote_batches b ON b.batch_id = k.batch_id
WHERE k.time IS NOT NULL
