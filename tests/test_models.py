"""The recurrent network: gradients, resumable training, save/reload and learning."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from seriescast.operators import linear


def _sine_samples(spark, window, n=600, test=100, n_series=4):
    """Made-up learnable series: price = 1500 + 200 sin(2 pi idx / 25 + series)."""
    rows = []
    for s in range(n_series):
        price = 1500 + 200 * np.sin(2 * np.pi * np.arange(1, n + 1) / 25 + s)
        lo, hi = price.min(), price.max()
        scaled = (price - lo) / (hi - lo)
        n_train = n - test - window
        n_fit = int(np.floor(n_train * 0.9))
        for i in range(window, n):
            k = i - window
            role = "fit" if k < n_fit else ("validation" if k < n_train else "test")
            rows.append((s, "SIN", i + 1, None, role, scaled[i - window:i].tolist(), float(scaled[i]),
                         float(lo), float(hi)))
    return spark.createDataFrame(
        rows, "source_id long, symbol string, idx long, time date, role string, x array<double>, "
        "y double, lo double, hi double")


def test_least_squares_picks_the_minimum_norm_solution():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(50, 5))
    x[:, 4] = x[:, 3]  # collinear columns: many minimisers
    y = x @ np.array([1.0, -2.0, 0.5, 1.0, 1.0]) + 3.0
    coef = linear._least_squares(x, y)
    xc = x - x.mean(axis=0)
    want = np.linalg.pinv(xc) @ (y - y.mean())
    assert np.allclose(coef[1:], want) and np.isclose(coef[0], 3.0)
    assert np.isclose(coef[4], coef[5])


def test_linear_fit_matches_numpy_on_each_series(spark):
    samples = _sine_samples(spark, 5, n=120, test=20, n_series=2)
    coefs = {r.source_id: np.array(r.coefficients) for r in linear.fit_linear_lags(samples).collect()}
    pdf = samples.filter("role != 'test'").toPandas()
    for s, g in pdf.groupby("source_id"):
        x = np.vstack(g["x"].to_numpy())
        design = np.column_stack([np.ones(len(x)), x])
        best = np.linalg.lstsq(design, g["y"].to_numpy(), rcond=None)[0]
        sse = lambda c: float(np.sum((design @ c - g["y"].to_numpy()) ** 2))
        assert sse(coefs[s]) <= sse(best) * (1 + 1e-9) + 1e-18
