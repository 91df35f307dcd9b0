"""Mergeable least squares, pooled and walk-forward, against NumPy on all samples at once."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from conftest import data_dir

from seriescast.operators import least_squares, linear, samples
from seriescast.plans import jobs

RNG = np.random.default_rng(5)


def _rows(n, level=0.0, width=4):
    x = RNG.normal(level, 1.0, (n, width))
    return x, x @ np.arange(1, width + 1) + 3 + RNG.normal(0, 0.1, n)


@pytest.mark.parametrize("level", [0.0, 3e7])
def test_merged_factors_give_the_solution_of_all_samples(level):
    x, y = _rows(90, level)
    rows = np.column_stack([np.ones(90), x, y])
    parts = [least_squares.reduce_rows(rows[a:b]) for a, b in [(0, 2), (2, 50), (50, 90)]]
    got = least_squares.solve_factor(least_squares.merge_factors(parts), 90)
    assert got[1:] == pytest.approx(linear._least_squares(x, y)[1:], rel=1e-6)


def test_repeated_and_constant_inputs_give_the_smallest_coefficients():
    x, y = _rows(40)
    x = np.column_stack([x[:, 0], x[:, 0], np.full(40, 1e6)])
    got = least_squares.solve_factor(least_squares.reduce_rows(np.column_stack([np.ones(40), x, y])), 40)
    assert got[1] == pytest.approx(got[2]) and got[3] == pytest.approx(0)
    assert got == pytest.approx(linear._least_squares(x, y), rel=1e-6, abs=1e-6)


@pytest.mark.parametrize("fan_in", [64, 2])  # the second merges in several levels
def test_pooled_fit_over_many_tasks(spark, tmp_path, monkeypatch, fan_in):
    monkeypatch.setattr(least_squares, "FAN_IN", fan_in)
    x, y = _rows(200)
    df = spark.createDataFrame([(a.tolist(), float(b)) for a, b in zip(x, y)], "x array<double>, y double")
    n, got = least_squares.fit_pooled(df.repartition(7), str(tmp_path))
    assert n == 200 and got == pytest.approx(linear._least_squares(x, y).tolist())
    assert least_squares.fit_pooled(df.filter("y is null"), str(tmp_path / "none")) is None


def _series(spark, symbol, days, missing=()):
    start = dt.date(2018, 6, 1)
    prices = 1000 + np.cumsum(RNG.normal(0, 1, days))
    return [(1, symbol, start + dt.timedelta(i), i + 1, None if i in missing else float(p)) for i, p in enumerate(prices)]


def test_walk_forward_models_see_earlier_years_only(spark):
    rows = _series(spark, "A", 900, missing=(400,)) + _series(spark, "B", 120)
    df = spark.createDataFrame(rows, "source_id long, symbol string, time date, idx long, price double")
    kept = least_squares.price_samples(samples.with_windows(df, 5, value="price")).cache()
    got = least_squares.walk_forward_scores(kept, least_squares.walk_forward_models(kept, min_train=150)).collect()
    price = np.array([np.nan if p is None else p for *_, p in rows[:900]])
    want = {}
    for year in (2018, 2019, 2020):
        made = [(t.year, price[i - 5 : i], price[i]) for i, (_, _, t, *_) in enumerate(rows[:900]) if i >= 5]
        made = [m for m in made if not np.isnan([*m[1], m[2]]).any()]
        train, test = [m for m in made if m[0] < year], [m for m in made if m[0] == year]
        if len(train) >= 150 and test:
            b = linear._least_squares(np.array([x for _, x, _ in train]), np.array([y for *_, y in train]))
            x, y = np.array([x for _, x, _ in test]), np.array([y for *_, y in test])
            err = y - b[0] - x @ b[1:]
            want[year] = (len(train), len(test), (err**2).mean(), (abs(err) / abs(y)).mean(), ((y - x[:, -1]) ** 2).mean())
    assert {r.symbol for r in got} == {"A"} and {r.year for r in got} == set(want) == {2019, 2020}
    for r in got:
        assert (r.n_train, r.n_test, r.mse, r.mape, r.naive_mse) == pytest.approx(want[r.year])


def test_pooled_forecast_scores_every_series_with_one_model(spark):
    root = data_dir("sf0.001")
    made = jobs._samples(jobs.Tables(spark, root)).toPandas()
    train = made[made.role != "test"]
    b = linear._least_squares(np.vstack(train.x), train.y.to_numpy())
    test = made[made.role == "test"]
    test = test.assign(error=(test.y - b[0] - np.vstack(test.x) @ b[1:]) ** 2)
    want = test.groupby(["source_id", "symbol"]).error.mean().to_dict()
    got = {(r.source_id, r.symbol): r.mse for r in jobs.pooled_linear_forecast(spark, root).filter("unit = 'scaled'").collect()}
    assert got == pytest.approx(want, rel=1e-6)


def test_without_train_samples_a_pooled_model_scores_nothing(spark, tmp_path):
    only_test = jobs._samples(jobs.Tables(spark, data_dir("sf0.001"))).filter("role = 'test'")
    jobs.run_pooled_fit(only_test, str(tmp_path))
    model = spark.read.schema(linear.TERM_SCHEMA).parquet(f"{tmp_path}/model")
    assert linear.score_with_terms(only_test, model).count() == 0


def test_samples_are_reduced_before_anything_is_sorted_or_shuffled(spark, tmp_path):
    rows = [(1, "AB"[i % 2], 2018 + i // 150, "fit", RNG.normal(size=3).tolist(), float(i)) for i in range(400)]
    schema = "source_id long, symbol string, year int, role string, x array<double>, y double"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/samples")
    made = spark.read.parquet(f"{tmp_path}/samples")
    for df in (least_squares.walk_forward_models(made, 50), least_squares.window_errors(made, [2, 3])):
        below = df._jdf.queryExecution().sparkPlan().toString().split("MapInArrow")
        assert len(below) == 2 and "Sort" not in below[1] and "Exchange" not in below[1]
    n, factor = least_squares.group_factor(least_squares.sample_factors(made.repartition(5), ["role"]).toPandas())
    want = np.array([[1, *r[4], r[5]] for r in rows])
    assert n == 400 and factor.T @ factor == pytest.approx(want.T @ want)
