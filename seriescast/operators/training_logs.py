"""Analysis of logged training runs: loss curves, keep-best epochs and policy replays.

A run's log may hold an epoch several times (a crash and resume writes it
again later; some lines are written twice). The valid line of an epoch is
the latest logged one.

The learning-rate and early-stopping rules are sequential, so they are
replayed with ``aggregate`` over each run's epochs in order, a JVM-side fold.
A run has at most ``max_epochs`` (100) epochs, so its array is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The training policy (defaults of the recurrent forecaster).
INITIAL_RATE = 1e-4
RATE_FACTOR = 0.2
MIN_RATE = 1e-5
PLATEAU_PATIENCE = 5
PLATEAU_MIN_DELTA = 1e-4
STOP_PATIENCE = 10
DEFAULT_MAX_EPOCHS = 100


def epoch_lines(fit_traces: DataFrame) -> DataFrame:
    """Per run and epoch: the valid line, the line count and the distinct-line count."""
    valid = F.max(F.struct("logged_at", "loss", "val_loss")).alias("_v")
    return fit_traces.groupBy("run_id", "epoch").agg(
        valid,
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("logged_at", "loss", "val_loss").alias("n_distinct"),
    )


def training_history(fit_traces: DataFrame) -> DataFrame:
    """Clean per-epoch loss curve of every logged run."""
    return epoch_lines(fit_traces).select(
        "run_id",
        "epoch",
        F.col("_v.loss").alias("loss"),
        F.col("_v.val_loss").alias("val_loss"),
        F.col("_v.logged_at").alias("logged_at"),
        "n_lines",
    )


def _run_summary(history: DataFrame) -> DataFrame:
    return history.groupBy("run_id").agg(
        F.min(F.struct("val_loss", "epoch")).alias("_best"),
        F.max("epoch").alias("last_epoch"),
        F.count(F.lit(1)).alias("n_epochs"),
    )


def best_epoch_per_run(history: DataFrame, fit_runs: DataFrame) -> DataFrame:
    """Per run: the epoch a keep-best checkpoint holds (least val_loss, earliest on ties)."""
    runs = fit_runs.select("run_id", "source_id", "symbol")
    return _run_summary(history).join(runs, "run_id", "left").select(
        "run_id",
        "source_id",
        "symbol",
        F.col("_best.epoch").alias("best_epoch"),
        F.col("_best.val_loss").alias("best_val_loss"),
        "last_epoch",
        "n_epochs",
    )


def _epochs_in_order(history: DataFrame) -> DataFrame:
    return history.groupBy("run_id").agg(
        F.array_sort(F.collect_list(F.struct("epoch", "val_loss"))).alias("_h")
    )


_LR_ROWS = "array<struct<epoch:int,lr:double,cut:boolean>>"


def replay_lr_schedule(history: DataFrame) -> DataFrame:
    """Learning rate each epoch would use under the plateau rule, and where it was cut."""
    init = F.struct(
        F.lit(INITIAL_RATE).alias("rate"),
        F.lit(float("inf")).alias("best"),
        F.lit(0).alias("wait"),
        F.array().cast(_LR_ROWS).alias("out"),
    )

    def step(acc, e):
        improved = e["val_loss"] < acc["best"] - F.lit(PLATEAU_MIN_DELTA)
        wait = F.when(improved, F.lit(0)).otherwise(acc["wait"] + 1)
        best = F.when(improved, e["val_loss"]).otherwise(acc["best"])
        cut = ~improved & (wait >= PLATEAU_PATIENCE) & (acc["rate"] > F.lit(MIN_RATE))
        rate = F.when(cut, F.greatest(acc["rate"] * F.lit(RATE_FACTOR), F.lit(MIN_RATE)))
        row = F.struct(e["epoch"].alias("epoch"), acc["rate"].alias("lr"), cut.alias("cut"))
        return F.struct(
            rate.otherwise(acc["rate"]).alias("rate"),
            best.alias("best"),
            F.when(cut, F.lit(0)).otherwise(wait).alias("wait"),
            F.concat(acc["out"], F.array(row)).alias("out"),
        )

    replayed = _epochs_in_order(history).select(
        "run_id", F.aggregate("_h", init, step)["out"].alias("_out")
    )
    return replayed.select("run_id", F.inline("_out"))


def early_stop_replay(history: DataFrame, fit_runs: DataFrame) -> DataFrame:
    """Where each run should have stopped under the early-stopping rule, against its log."""
    init = F.struct(
        F.lit(float("inf")).alias("best"),
        F.lit(0).alias("since"),
        F.lit(None).cast("int").alias("stop"),
    )

    def step(acc, e):
        improved = e["val_loss"] < acc["best"]
        since = F.when(improved, F.lit(0)).otherwise(acc["since"] + 1)
        return F.struct(
            F.when(improved, e["val_loss"]).otherwise(acc["best"]).alias("best"),
            since.alias("since"),
            F.coalesce(acc["stop"], F.when(since >= STOP_PATIENCE, e["epoch"])).alias("stop"),
        )

    replayed = _epochs_in_order(history).select(
        "run_id", F.aggregate("_h", init, step)["stop"].alias("_stop")
    )
    summary = _run_summary(history).join(replayed, "run_id")
    runs = fit_runs.select("run_id", "max_epochs")
    out = summary.join(runs, "run_id", "left")
    max_epochs = F.coalesce(F.col("max_epochs"), F.lit(DEFAULT_MAX_EPOCHS))
    stop = F.least(F.coalesce(F.col("_stop"), F.col("last_epoch")), max_epochs)
    return out.select(
        "run_id",
        stop.cast("int").alias("stop_epoch"),
        F.col("_best.epoch").alias("best_epoch"),
        "last_epoch",
        (F.col("last_epoch") == stop).alias("consistent"),
    )


def training_runs_summary(fit_runs: DataFrame, fit_traces: DataFrame) -> DataFrame:
    """Per instrument and model: runs, traced runs, restarted runs and best losses."""
    lines = epoch_lines(fit_traces)
    restarted = lines.groupBy("run_id").agg(
        F.max(F.col("n_distinct") >= 2).alias("_restarted")
    )
    history = lines.select(
        "run_id", "epoch", F.col("_v.val_loss").alias("val_loss")
    )
    per_run = _run_summary(history).join(restarted, "run_id")
    out = fit_runs.select("run_id", "symbol", "model").join(per_run, "run_id", "left")
    traced = F.col("n_epochs").isNotNull()
    return out.groupBy("symbol", "model").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(traced).alias("n_traced"),
        F.count_if(F.coalesce(F.col("_restarted"), F.lit(False))).alias("n_restarted"),
        F.avg(F.col("_best.val_loss")).alias("mean_best_val_loss"),
        F.max("last_epoch").alias("max_last_epoch"),
    )
