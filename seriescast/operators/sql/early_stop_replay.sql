-- needs: training_history
-- The early-stopping rule replayed epoch by epoch with a recursive CTE.
WITH RECURSIVE ordered AS (
    SELECT run_id, epoch, val_loss,
           row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS k
    FROM training_history
), replay(run_id, k, best, since, stop) AS (
    SELECT run_id, k, val_loss, 0, CAST(NULL AS INTEGER) FROM ordered WHERE k = 1
    UNION ALL
    SELECT o.run_id, o.k,
        CASE WHEN o.val_loss < r.best THEN o.val_loss ELSE r.best END,
        CASE WHEN o.val_loss < r.best THEN 0 ELSE r.since + 1 END,
        coalesce(r.stop, CASE WHEN NOT (o.val_loss < r.best) AND r.since + 1 >= 10
                              THEN o.epoch END)
    FROM replay r JOIN ordered o ON o.run_id = r.run_id AND o.k = r.k + 1
), summary AS (
    SELECT run_id, CAST(arg_min(epoch, (val_loss, epoch)) AS INTEGER) AS best_epoch,
           CAST(max(epoch) AS INTEGER) AS last_epoch
    FROM training_history GROUP BY run_id
), stops AS (SELECT run_id, max(stop) AS stop FROM replay GROUP BY run_id)
SELECT s.run_id,
    CAST(least(coalesce(p.stop, s.last_epoch), coalesce(fr.max_epochs, 100)) AS INTEGER) AS stop_epoch,
    s.best_epoch, s.last_epoch,
    s.last_epoch = least(coalesce(p.stop, s.last_epoch), coalesce(fr.max_epochs, 100)) AS consistent
FROM summary s JOIN stops p USING (run_id) LEFT JOIN fit_runs fr ON fr.run_id = s.run_id
