-- needs: training_history
WITH per_run AS (
    SELECT run_id, min(val_loss) AS best_val_loss, max(epoch) AS last_epoch FROM training_history
    GROUP BY run_id
), restarted AS (
    SELECT run_id, bool_or(n_distinct >= 2) AS restarted FROM (
        SELECT run_id, epoch, count(DISTINCT (logged_at, loss, val_loss)) AS n_distinct
        FROM fit_traces GROUP BY run_id, epoch) GROUP BY run_id
)
SELECT r.symbol, r.model, CAST(count(*) AS BIGINT) AS n_runs,
    CAST(count(p.run_id) AS BIGINT) AS n_traced,
    CAST(count(*) FILTER (WHERE coalesce(x.restarted, false)) AS BIGINT) AS n_restarted,
    avg(p.best_val_loss) AS mean_best_val_loss, CAST(max(p.last_epoch) AS INTEGER) AS max_last_epoch
FROM fit_runs r LEFT JOIN per_run p ON p.run_id = r.run_id
LEFT JOIN restarted x ON x.run_id = r.run_id
GROUP BY r.symbol, r.model
