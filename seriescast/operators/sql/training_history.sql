SELECT run_id, epoch, arg_max(loss, logged_at) AS loss, arg_max(val_loss, logged_at) AS val_loss,
       max(logged_at) AS logged_at, CAST(count(*) AS BIGINT) AS n_lines
FROM fit_traces GROUP BY run_id, epoch
