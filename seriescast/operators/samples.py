"""Chronological split, min-max scaling and sliding-window samples per series.

All per-series quantities (N, T, scaling range, lags, validation ranks) are
window functions over the same ``partitionBy(source_id, symbol)`` frame that
numbers the daily rows. Catalyst therefore plans a single exchange and sort
for the whole preparation, and no statistics table is joined back. A
series' frame is bounded by the calendar (one row per day).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriescast.functions.parsing import is_usable, usable
from seriescast.operators.common import SERIES_KEYS

HOLDOUT_YEAR = 2021
WINDOW = 30
VALIDATION_FRACTION = 0.1
WINDOW_CHOICES = (5, 10, 20, 30, 60)


def _series() -> Window:
    return Window.partitionBy(*SERIES_KEYS)


def _series_in_time() -> Window:
    return Window.partitionBy(*SERIES_KEYS).orderBy("time")


def holdout_size(daily: DataFrame, year: int = HOLDOUT_YEAR) -> DataFrame:
    """Per series: N rows and T, its rows dated in ``year`` (the holdout length)."""
    return daily.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.year("time") == year).alias("t")
    )


def with_split(daily: DataFrame, year: int = HOLDOUT_YEAR) -> DataFrame:
    """Add ``n``, ``t`` and ``split``: the last T rows of each series are test."""
    w = _series()
    df = daily.withColumn("n", F.count(F.lit(1)).over(w)).withColumn(
        "t", F.count_if(F.year("time") == year).over(w)
    )
    split = F.when(F.col("idx") <= F.col("n") - F.col("t"), F.lit("train")).otherwise(
        F.lit("test")
    )
    return df.withColumn("split", split)


def split_tail(daily: DataFrame, year: int = HOLDOUT_YEAR) -> DataFrame:
    """Every daily row labelled train or test."""
    return with_split(daily, year).select(*SERIES_KEYS, "time", "idx", "price", "split")


def holdout_with_context(split_rows: DataFrame, window: int = WINDOW) -> DataFrame:
    """Test rows plus the ``window`` training rows before them (``idx > N - T - w``).

    ``split_rows`` must carry ``n`` and ``t`` (see :func:`with_split`).
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    bound = F.col("n") - F.col("t")
    return split_rows.filter(F.col("idx") > bound - window).select(
        *SERIES_KEYS,
        "time",
        "idx",
        "price",
        (F.col("idx") <= bound).alias("is_context"),
    )


def minmax_stats(daily: DataFrame, train_only: bool = False) -> DataFrame:
    """Per series least and greatest usable price and the rows that have one.

    With ``train_only`` only rows labelled train count (``daily`` then needs
    ``split``), which avoids leaking the test range into the scaling.
    """
    price = usable("price")
    if train_only:
        price = F.when(F.col("split") == "train", price)
    return daily.groupBy(*SERIES_KEYS).agg(
        F.min(price).alias("lo"), F.max(price).alias("hi"), F.count(price).alias("n_used")
    )


def scale_value(v, lo, hi) -> Column:
    """``(v - lo) / (hi - lo)``; 0.5 for a constant series; null and NaN pass through."""
    v, lo, hi = (F.col(c) if isinstance(c, str) else c for c in (v, lo, hi))
    return (
        F.when(v.isNull(), F.lit(None).cast("double"))
        .when(F.isnan(v), v)
        .when(hi == lo, F.lit(0.5))
        .otherwise((v - lo) / (hi - lo))
    )


def unscale_value(s, lo, hi) -> Column:
    """``s * (hi - lo) + lo``, the inverse of :func:`scale_value`; null and NaN pass."""
    s, lo, hi = (F.col(c) if isinstance(c, str) else c for c in (s, lo, hi))
    return (
        F.when(s.isNull(), F.lit(None).cast("double"))
        .when(F.isnan(s), s)
        .when(hi == lo, lo)
        .otherwise(s * (hi - lo) + lo)
    )


def with_scaling(split_rows: DataFrame, fit_on: str = "all") -> DataFrame:
    """Add the series' ``lo``, ``hi`` and ``scaled`` price (window aggregates, no join)."""
    if fit_on not in ("all", "train"):
        raise ValueError("fit_on must be 'all' or 'train'")
    price = usable("price")
    if fit_on == "train":
        price = F.when(F.col("split") == "train", price)
    w = _series()
    df = split_rows.withColumn("lo", F.min(price).over(w)).withColumn("hi", F.max(price).over(w))
    return df.withColumn("scaled", scale_value("price", "lo", "hi"))


def scale_prices(daily: DataFrame, year: int = HOLDOUT_YEAR, fit_on: str = "all") -> DataFrame:
    """Min-max scaled price of every daily row with its split label."""
    return with_scaling(with_split(daily, year), fit_on).select(
        *SERIES_KEYS, "time", "idx", "split", "price", "scaled"
    )


def unscale_prices(scaled_rows: DataFrame) -> DataFrame:
    """Scaled values back to price units; ``scaled_rows`` carries ``lo`` and ``hi``."""
    return scaled_rows.select(
        *SERIES_KEYS, "idx", "scaled", unscale_value("scaled", "lo", "hi").alias("price_back")
    )


def with_windows(scaled_rows: DataFrame, window: int = WINDOW, value: str = "scaled") -> DataFrame:
    """Add ``x`` (the previous ``window`` values, oldest first; scaled prices by default) and ``keep``.

    ``x`` is null on rows with ``idx <= window``. ``keep`` is true for rows
    that are a sample target whose ``x`` and ``y`` hold no null or NaN. The
    ``window`` lags share one window operator, ordered like the index, so no
    extra sort is planned.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    w = _series_in_time()
    lags = F.array(*[F.lag(value, k).over(w) for k in range(window, 0, -1)])
    target = F.col("idx") > window
    df = scaled_rows.withColumn("x", F.when(target, lags))
    clean = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v)) & is_usable(value)
    return df.withColumn("keep", target & F.coalesce(clean, F.lit(False)))


def with_roles(windowed: DataFrame, fraction: float = VALIDATION_FRACTION) -> DataFrame:
    """Add ``role``: fit, validation or test for kept samples, null otherwise.

    Of a series' m kept training samples, ranked by time, the first
    ``floor((1 - fraction) * m)`` are fit and the rest validate.
    """
    train = F.col("keep") & (F.col("split") == "train")
    one = F.when(train, F.lit(1)).otherwise(F.lit(0))
    running = Window.partitionBy(*SERIES_KEYS).orderBy("time").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    df = windowed.withColumn("_m", F.sum(one).over(_series())).withColumn(
        "_r", F.sum(one).over(running)
    )
    n_fit = F.floor(F.col("_m") * F.lit(1.0 - fraction))
    role = (
        F.when(train & (F.col("_r") <= n_fit), F.lit("fit"))
        .when(train, F.lit("validation"))
        .when(F.col("keep"), F.lit("test"))
    )
    return df.withColumn("role", role).drop("_m", "_r")


def sample_frame(
    daily: DataFrame,
    year: int = HOLDOUT_YEAR,
    window: int = WINDOW,
    fraction: float = VALIDATION_FRACTION,
    fit_on: str = "all",
) -> DataFrame:
    """Every daily row with split, scaling, window and role columns (one lazy plan)."""
    return with_roles(with_windows(with_scaling(with_split(daily, year), fit_on), window), fraction)


def sliding_windows(frame: DataFrame) -> DataFrame:
    """Kept windowed samples: ``x`` the previous scaled prices, ``y`` the next one."""
    return frame.filter("keep").select(
        *SERIES_KEYS, "idx", "time", "split", "x", F.col("scaled").alias("y")
    )


def sample_counts(frame: DataFrame, window: int = WINDOW) -> DataFrame:
    """Kept and dropped samples per series and split, zero counts included."""
    target = F.col("idx") > window

    def count(split, kept):
        cond = target & (F.col("split") == split) & (F.col("keep") if kept else ~F.col("keep"))
        return F.count_if(cond)

    agg = frame.groupBy(*SERIES_KEYS).agg(
        count("train", True).alias("tk"),
        count("train", False).alias("td"),
        count("test", True).alias("sk"),
        count("test", False).alias("sd"),
    )
    rows = F.array(
        F.struct(F.lit("train").alias("split"), F.col("tk").alias("n_samples"), F.col("td").alias("n_dropped")),
        F.struct(F.lit("test").alias("split"), F.col("sk").alias("n_samples"), F.col("sd").alias("n_dropped")),
    )
    return agg.select(*SERIES_KEYS, F.inline(rows))


def validation_split(frame: DataFrame) -> DataFrame:
    """Roles of the training samples: the latest tenth of each series validates."""
    return frame.filter(F.col("role").isin("fit", "validation")).select(
        *SERIES_KEYS, "idx", "role"
    )


def prepared_samples(frame: DataFrame) -> DataFrame:
    """Samples with fit, validation and test roles and the series' scaling range."""
    return frame.filter("keep").select(
        *SERIES_KEYS,
        "idx",
        "time",
        "role",
        "x",
        F.col("scaled").alias("y"),
        "lo",
        "hi",
    )


def holdout_summary(frame: DataFrame) -> DataFrame:
    """One row per series: N, T, samples per role, first test day and scaling range."""
    first_test = F.col("idx") == F.col("n") - F.col("t") + 1
    return frame.groupBy(*SERIES_KEYS).agg(
        F.max("n").cast("long").alias("n"),
        F.max("t").cast("long").alias("t"),
        F.count_if(F.col("role") == "fit").alias("n_fit"),
        F.count_if(F.col("role") == "validation").alias("n_validation"),
        F.count_if(F.col("role") == "test").alias("n_test"),
        F.max(F.when(first_test & (F.col("t") > 0), F.col("time"))).alias("first_test_time"),
        F.max("lo").alias("lo"),
        F.max("hi").alias("hi"),
    )


def price_history_table(split_rows: DataFrame) -> DataFrame:
    """Chart data: usable prices in price units, labelled train or test."""
    return split_rows.filter(is_usable("price")).select(
        *SERIES_KEYS, "time", "idx", "price", F.lit("price").alias("unit"), "split"
    )
