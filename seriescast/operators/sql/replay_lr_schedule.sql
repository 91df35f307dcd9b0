-- needs: training_history
-- The plateau rule replayed epoch by epoch with a recursive CTE.
WITH RECURSIVE ordered AS (
    SELECT run_id, epoch, val_loss,
           row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS k
    FROM training_history
), replay(run_id, k, epoch, lr, cut, rate, best, wait) AS (
    SELECT run_id, k, epoch, 1e-4,
        NOT (val_loss < CAST('inf' AS DOUBLE) - 1e-4) AND 1 >= 5 AND 1e-4 > 1e-5,
        CASE WHEN NOT (val_loss < CAST('inf' AS DOUBLE) - 1e-4) AND 1 >= 5 AND 1e-4 > 1e-5
             THEN greatest(1e-4 * 0.2, 1e-5) ELSE 1e-4 END,
        CASE WHEN val_loss < CAST('inf' AS DOUBLE) - 1e-4 THEN val_loss
             ELSE CAST('inf' AS DOUBLE) END,
        CASE WHEN val_loss < CAST('inf' AS DOUBLE) - 1e-4 THEN 0 ELSE 1 END
    FROM ordered WHERE k = 1
    UNION ALL
    SELECT o.run_id, o.k, o.epoch, r.rate,
        NOT (o.val_loss < r.best - 1e-4) AND r.wait + 1 >= 5 AND r.rate > 1e-5,
        CASE WHEN NOT (o.val_loss < r.best - 1e-4) AND r.wait + 1 >= 5 AND r.rate > 1e-5
             THEN greatest(r.rate * 0.2, 1e-5) ELSE r.rate END,
        CASE WHEN o.val_loss < r.best - 1e-4 THEN o.val_loss ELSE r.best END,
        CASE WHEN o.val_loss < r.best - 1e-4 THEN 0
             WHEN r.wait + 1 >= 5 AND r.rate > 1e-5 THEN 0
             ELSE r.wait + 1 END
    FROM replay r JOIN ordered o ON o.run_id = r.run_id AND o.k = r.k + 1
)
SELECT run_id, CAST(epoch AS INTEGER) AS epoch, CAST(lr AS DOUBLE) AS lr, cut FROM replay
