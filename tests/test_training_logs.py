"""Replaying the training policy from logged validation losses (made-up logs)."""

from __future__ import annotations

import datetime as dt

import numpy as np
from seriescast.operators import training_logs
from seriescast.sources.tables import FIT_RUNS, FIT_TRACES

TRACES = {
    1: [0.5, 0.4, 0.3] + [0.35] * 10,
    2: [1 - 0.005 * e for e in range(1, 101)],
    3: [0.5 - 1e-7 * e for e in range(1, 101)],
}


def history(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(run, e, 0.1, v, t0 + dt.timedelta(minutes=e))
            for run, vals in TRACES.items() for e, v in enumerate(vals, start=1)]
    # A crashed and resumed run logs epoch 2 of run 1 again later, plus a double write.
    rows.append((1, 2, 0.9, 0.9, t0))
    rows.append(rows[0])
    traces = spark.createDataFrame(rows, FIT_TRACES)
    runs = spark.createDataFrame(
        [(r, 1, "XAU/USD", "lstm", 30, 2021, 32, 100, None, t0) for r in TRACES], FIT_RUNS
    )
    return traces, runs


def lr_by_epoch(spark, run):
    traces, _ = history(spark)
    rows = training_logs.replay_lr_schedule(training_logs.training_history(traces)).filter(
        f"run_id = {run}").collect()
    return {r.epoch: r.lr for r in rows}


def test_history_keeps_the_latest_line_of_each_epoch(spark):
    traces, _ = history(spark)
    got = {(r.run_id, r.epoch): r for r in training_logs.training_history(traces).collect()}
    assert got[(1, 2)].val_loss == 0.4 and got[(1, 2)].n_lines == 2
    assert got[(1, 1)].n_lines == 2 and len(got) == 213




def test_plateau_replay_matches_documented_traces(spark):
    lr1 = lr_by_epoch(spark, 1)
    assert all(lr1[e] == 1e-4 for e in range(1, 9)) and all(
        abs(lr1[e] - 2e-5) < 1e-12 for e in range(9, 14))
    assert set(lr_by_epoch(spark, 2).values()) == {1e-4}
    lr3 = lr_by_epoch(spark, 3)
    assert all(lr3[e] == 1e-4 for e in range(1, 7))
    assert all(abs(lr3[e] - 2e-5) < 1e-12 for e in range(7, 12))
    assert all(lr3[e] == 1e-5 for e in range(12, 101))


def test_early_stop_and_best_epoch_replay(spark):
    traces, runs = history(spark)
    h = training_logs.training_history(traces)
    stop = {r.run_id: r for r in training_logs.early_stop_replay(h, runs).collect()}
    assert (stop[1].best_epoch, stop[1].stop_epoch, stop[1].consistent) == (3, 13, True)
    assert (stop[2].best_epoch, stop[2].stop_epoch) == (100, 100)
    assert (stop[3].best_epoch, stop[3].stop_epoch) == (100, 100)
    summary = {r.model: r for r in training_logs.training_runs_summary(runs, traces).collect()}
    assert summary["lstm"].n_runs == 3 and summary["lstm"].n_restarted == 1
