"""Queries without an SQL statement, checked against exact brute-force versions."""

from __future__ import annotations

import math

import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from seriescast.functions.parsing import is_usable
from seriescast.operators import linear
from seriescast.plans import jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_quartiles_are_group_values_within_the_rank_tolerance(spark, scale):
    root = data_dir(scale)
    got = {(r.symbol, r.year): r for r in jobs.approx_price_quantiles(spark, root).collect()}
    daily = jobs._closing(jobs.Tables(spark, root)).filter(is_usable("price"))
    groups = daily.groupBy("symbol", F.year("time").alias("year")).agg(
        F.sort_array(F.collect_list("price")).alias("prices")).collect()
    assert len(groups) == len(got)
    for g in groups:
        r = got[(g.symbol, g.year)]
        prices, n = g.prices, len(g.prices)
        assert r.n == n
        for q, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            ranks = [i + 1 for i, p in enumerate(prices) if p == value]
            target = math.ceil(q * n)
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_counts_are_within_five_percent(spark, scale):
    root = data_dir(scale)
    t = jobs.Tables(spark, root)
    exact = {r.symbol: (r.n, r.feeds) for r in t.quote_rows.select(
        F.upper(F.trim("symbol")).alias("symbol"), "source_id").join(
        t.instruments.select("symbol"), "symbol", "left_semi").groupBy("symbol").agg(
        F.count("*").alias("n"), F.count_distinct("source_id").alias("feeds")).collect()}
    got = {r.symbol: r for r in jobs.approx_feeds_per_symbol(spark, root).collect()}
    assert set(got) == set(exact)
    for s, (n, feeds) in exact.items():
        assert got[s].n_lines == n and got[s].approx_feeds >= 1
        assert abs(got[s].approx_feeds - feeds) <= max(round(0.05 * feeds), 0)


def test_error_quantiles_are_group_values_within_the_rank_tolerance(spark):
    root = data_dir("sf0.01")
    scored = jobs.scored_forecasts(spark, root).filter(F.col("abs_pct_error").isNotNull())
    groups = scored.groupBy("symbol", "model").agg(
        F.sort_array(F.collect_list("abs_pct_error")).alias("e")).collect()
    got = {(r.symbol, r.model): r for r in jobs.approx_error_quantiles(spark, root).collect()}
    for g in groups:
        r, n = got[(g.symbol, g.model)], len(g.e)
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, v in enumerate(g.e) if v == value]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= max(1, 0.01 * n)


def test_linear_forecast_metrics_match_numpy(spark):
    root = data_dir("sf0.001")
    got = {(r.source_id, r.symbol, r.unit): r for r in jobs.holdout_linear_forecast(spark, root).collect()}
    pdf = jobs._samples(jobs.Tables(spark, root)).toPandas()
    checked = 0
    for (s, sym), g in pdf.groupby(["source_id", "symbol"]):
        train, test = g[g.role != "test"], g[g.role == "test"]
        if train.empty or test.empty:
            continue
        x = np.vstack(train.x.to_numpy())
        design = np.column_stack([np.ones(len(x)), x])
        coef = np.linalg.lstsq(design, train.y.to_numpy(), rcond=None)[0]
        p = np.column_stack([np.ones(len(test)), np.vstack(test.x.to_numpy())]) @ coef
        y = test.y.to_numpy()
        mse = float(np.mean((y - p) ** 2))
        r = got[(s, sym, "scaled")]
        assert r.n == len(y) and r.mse == pytest.approx(mse, rel=1e-6)
        lo, hi = test.lo.iloc[0], test.hi.iloc[0]
        assert got[(s, sym, "price")].mse == pytest.approx(mse * (hi - lo) ** 2, rel=1e-6)
        checked += 1
    assert checked > 0


def test_one_lag_line_matches_numpy_polyfit(spark):
    root = data_dir("sf0.001")
    samples = jobs._samples(jobs.Tables(spark, root))
    got = {(r.source_id, r.symbol): r for r in linear.fit_linear_one_lag(samples).collect()}
    pdf = samples.filter("role != 'test'").toPandas()
    for (s, sym), g in pdf.groupby(["source_id", "symbol"]):
        u = np.array([x[-1] for x in g.x])
        slope, intercept = np.polyfit(u, g.y.to_numpy(), 1)
        assert got[(s, sym)].slope == pytest.approx(slope, rel=1e-8)
        assert got[(s, sym)].intercept == pytest.approx(intercept, rel=1e-8, abs=1e-12)
