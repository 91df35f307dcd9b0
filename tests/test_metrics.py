"""Forecast metrics on small made-up predictions."""

from __future__ import annotations

import pytest

from seriescast.functions.metrics import forecast_metrics, metrics_in_both_units

PAIRS = [(0.2, 0.25), (0.4, 0.35), (0.5, 0.5), (1.0, 0.8)]


def scored(spark, pairs, lo=1000.0, hi=2000.0):
    rows = [(1, float(y), float(p), lo, hi) for y, p in pairs]
    return spark.createDataFrame(rows, "k long, y double, prediction double, lo double, hi double")


def test_metrics_in_scaled_and_price_units(spark):
    got = {r.unit: r for r in metrics_in_both_units(scored(spark, PAIRS), ["k"]).collect()}
    s, p = got["scaled"], got["price"]
    assert (s.n, s.mse, s.mape, s.accuracy) == (4, pytest.approx(0.01125), pytest.approx(0.14375), pytest.approx(0.85625))
    assert s.r2 == pytest.approx(0.870504, abs=1e-6)
    assert p.mse == pytest.approx(11250.0) and p.mape == pytest.approx(0.044345, abs=1e-6)
    assert p.r2 == pytest.approx(s.r2, abs=1e-12)


def test_metric_edge_cases(spark):
    def one(pairs):
        (r,) = forecast_metrics(scored(spark, pairs), ["k"]).collect()
        return r

    zero = one([(0.0, 0.5), (1.0, 1.0)])
    assert zero.mape == pytest.approx(0.5 / 2.220446049250313e-16 / 2)
    assert one([(3.0, 3.0), (3.0, 3.0)]).r2 == 1.0
    assert one([(3.0, 3.0), (3.0, 2.0)]).r2 == 0.0
    assert one([(3.0, 2.0)]).r2 is None
    assert forecast_metrics(scored(spark, []), ["k"]).count() == 0
