-- needs: training_history
SELECT h.run_id, r.source_id, r.symbol, h.best_epoch, h.best_val_loss, h.last_epoch, h.n_epochs
FROM (
    SELECT run_id, CAST(arg_min(epoch, (val_loss, epoch)) AS INTEGER) AS best_epoch,
        min(val_loss) AS best_val_loss, CAST(max(epoch) AS INTEGER) AS last_epoch,
        CAST(count(*) AS BIGINT) AS n_epochs
    FROM training_history GROUP BY run_id
) h LEFT JOIN fit_runs r ON r.run_id = h.run_id
