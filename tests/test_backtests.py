"""Backtests of the linear forecaster against plain loops over each series."""

from __future__ import annotations

import numpy as np
import pytest
from conftest import data_dir

from seriescast.operators import linear
from seriescast.operators.samples import WINDOW_CHOICES
from seriescast.plans import jobs


@pytest.fixture(scope="module")
def rows(spark):
    """Scaled rows of each series in order, with its range and roles."""
    frame = jobs._frame(jobs.Tables(spark, data_dir("sf0.01"))).toPandas().sort_values("idx")
    return {key: group.reset_index(drop=True) for key, group in frame.groupby(["source_id", "symbol"])}


def test_forecasts_several_rows_ahead_use_no_later_price(spark, rows):
    got = {(r.source_id, r.symbol, r.horizon): r for r in jobs.horizon_backtest(spark, data_dir("sf0.01")).collect()}
    want = {}
    for key, own in rows.items():
        train = own[own.role.isin(["fit", "validation"])]
        if len(train) < linear.MIN_TRAIN:
            continue
        b = linear._least_squares(np.vstack(train.x), train.scaled.to_numpy())
        size = own.hi[0] - own.lo[0]
        for i in own.index[own.role == "test"]:
            seen = list(own.x[i])
            for h in range(1, 11):
                seen.append(b[0] + np.dot(b[1:], seen[-30:]))
                if i + h <= len(own) and not np.isnan(y := own.scaled[i + h - 1]):
                    want.setdefault((*key, h), []).append((size * (y - seen[-1]), size * (y - own.x[i][-1])))
    assert set(got) == set(want)
    for key, errors in want.items():
        mse, naive = (np.array(errors) ** 2).mean(0)
        assert (got[key].n, got[key].mse, got[key].naive_mse) == (len(errors), pytest.approx(mse, rel=1e-5), pytest.approx(naive))
    one = {(r.source_id, r.symbol): r.mape for r in jobs.holdout_linear_forecast(spark, data_dir("sf0.01")).filter("unit = 'price'").collect()}
    assert all(r.mape == pytest.approx(one[r.source_id, r.symbol], rel=1e-6) for r in got.values() if r.horizon == 1)


def test_window_lengths_are_compared_on_the_same_targets(spark, rows):
    got = {(r.source_id, r.symbol, r.window): r for r in jobs.tune_window_length(spark, data_dir("sf0.01")).collect()}
    want = {}
    for key, own in rows.items():
        price = own.price.to_numpy(dtype=float)
        targets = [i for i in range(60, len(own)) if not np.isnan(price[i - 60 : i + 1]).any()]
        train, test = [i for i in targets if own.split[i] == "train"], [i for i in targets if own.split[i] == "test"]
        fit, val = train[: int(0.9 * len(train))], train[int(0.9 * len(train)) :]
        if len(fit) < 250 or not test:
            continue
        for w in WINDOW_CHOICES:
            x = {i: price[i - w : i] for i in targets}
            b = linear._least_squares(np.array([x[i] for i in fit]), price[fit])
            want[(*key, w)] = (len(fit), *[np.mean([(price[i] - b[0] - b[1:] @ x[i]) ** 2 for i in part]) for part in (val, test)])
    assert set(got) == set(want) and want
    for key, (n, val, test) in want.items():
        assert (got[key].n_fit, got[key].val_mse, got[key].test_mse) == (n, pytest.approx(val, rel=1e-5), pytest.approx(test, rel=1e-5))
        assert got[key].chosen == (val == min(v[1] for k, v in want.items() if k[:2] == key[:2]))
