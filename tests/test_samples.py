"""Split, scaling and windowed samples on a small made-up series (window 2)."""

from __future__ import annotations

import datetime as dt

import pytest

from seriescast.operators import samples

DAYS = [dt.date(2020, 12, 28), dt.date(2020, 12, 29), dt.date(2020, 12, 30), dt.date(2021, 1, 4),
        dt.date(2021, 1, 5), dt.date(2022, 1, 3), dt.date(2022, 1, 4)]
PRICES = [10.0, 20.0, 40.0, 30.0, 60.0, 90.0, 110.0]


def daily(spark, prices=PRICES, source_id=1, symbol="XAU/USD"):
    rows = [(source_id, symbol, d, p, i + 1) for i, (d, p) in enumerate(zip(DAYS, prices))]
    return spark.createDataFrame(rows, "source_id long, symbol string, time date, price double, idx long")


def frame(df, **kw):
    kw.setdefault("window", 2)
    return {r.idx: r for r in samples.sample_frame(df, **kw).collect()}


def approx(values, want):
    return values == pytest.approx(want, abs=1e-12)


def test_split_scale_windows_and_roles(spark):
    f = frame(daily(spark))
    assert [f[i].split for i in range(1, 8)] == ["train"] * 5 + ["test"] * 2
    assert approx([f[i].scaled for i in range(1, 8)], [0.0, 0.1, 0.3, 0.2, 0.5, 0.8, 1.0])
    assert f[1].x is None and f[2].x is None
    assert approx(f[3].x, [0.0, 0.1]) and approx(f[7].x, [0.5, 0.8])
    assert [f[i].role for i in range(1, 8)] == [None, None, "fit", "fit", "validation", "test", "test"]


def test_holdout_with_context_keeps_a_window_before_the_test_rows(spark):
    split = samples.with_split(daily(spark))
    got = {r.idx: r.is_context for r in samples.holdout_with_context(split, window=2).collect()}
    assert got == {4: True, 5: True, 6: False, 7: False}


def test_fit_on_train_only_does_not_clip_test_values(spark):
    f = frame(daily(spark), fit_on="train")
    assert approx([f[6].scaled, f[7].scaled], [1.6, 2.0])


def test_constant_series_scales_to_one_half(spark):
    f = frame(daily(spark, prices=[5.0] * 7))
    assert all(f[i].scaled == 0.5 for i in range(1, 8))


def test_year_without_rows_gives_no_test_rows(spark):
    f = frame(daily(spark), year=2019)
    assert all(f[i].split == "train" for i in range(1, 8))


def test_window_longer_than_series_gives_no_samples(spark):
    f = frame(daily(spark), window=7)
    assert not any(r.keep for r in f.values())


def test_a_missing_price_drops_every_sample_that_touches_it(spark):
    prices = list(PRICES)
    prices[2] = None
    f = frame(daily(spark, prices=prices))
    assert [i for i in range(1, 8) if f[i].keep] == [6, 7]
    counts = {(r.split): (r.n_samples, r.n_dropped)
              for r in samples.sample_counts(samples.sample_frame(daily(spark, prices=prices), window=2), window=2).collect()}
    assert counts == {"train": (0, 3), "test": (2, 0)}


def test_a_second_series_leaves_the_first_unchanged(spark):
    one = frame(daily(spark))
    both = samples.sample_frame(daily(spark).unionByName(daily(spark, [1.0] * 7, 2, "XAG/USD")), window=2)
    again = {r.idx: r for r in both.filter("source_id = 1").collect()}
    assert all(one[i].asDict() == again[i].asDict() for i in range(1, 8))


def test_unscale_inverts_scale(spark):
    scaled = samples.with_scaling(samples.with_split(daily(spark)))
    got = {r.idx: r.price_back for r in samples.unscale_prices(scaled).collect()}
    assert approx([got[i] for i in range(1, 8)], PRICES)


def test_summary_reports_lengths_and_first_test_day(spark):
    (r,) = samples.holdout_summary(samples.sample_frame(daily(spark), window=2)).collect()
    assert (r.n, r.t, r.n_fit, r.n_validation, r.n_test) == (7, 2, 2, 1, 2)
    assert r.first_test_time == dt.date(2022, 1, 3) and (r.lo, r.hi) == (10.0, 110.0)


def test_unscaling_passes_nan_when_the_series_has_no_range(spark):
    df = spark.createDataFrame([(float("nan"), None, None)], "s double, lo double, hi double")
    value = df.select(samples.unscale_value("s", "lo", "hi")).first()[0]
    assert value is not None and value != value
