"""The holdout job for one series of dated prices, such as a single vendor CSV file.

Columns are named by the caller (``Date`` and ``Price`` by default). The
volume and change columns are dropped, the date parsed as ``MM/dd/yyyy``,
every other column parsed as a comma-grouped number, and rows without a date
left out. Then: positions in date order, the last T rows as test (T = rows
in the holdout year), min-max scaling, 30-value windows, the latest tenth of
training windows for validation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.functions.metrics import metrics_in_both_units
from seriescast.operators import generic

DROPPED = ("Vol.", "Change %")


def prepare_series(
    raw: DataFrame,
    time: str = "Date",
    value: str = "Price",
    year: int = 2021,
    window: int = 30,
    fraction: float = 0.1,
    fit_on: str = "all",
    block: int = generic.DEFAULT_BLOCK,
) -> tuple[DataFrame, DataFrame]:
    """Samples ``(idx, <time>, split, role, x, y, lo, hi)`` and the scaling statistics."""
    df = generic.drop_columns(raw, DROPPED)
    df = generic.clean_dates(df, time)
    df = generic.clean_numbers(df, [c for c in df.columns if c != time])
    df = df.filter(F.col(time).isNotNull())
    df = generic.sequence_index(df, [time, value])
    split = generic.split_tail(df, generic.holdout_size(df, time, year))
    stats = generic.fit_minmax(split, value, fit_on=fit_on)
    scaled = generic.scale_minmax(split, stats, value)
    samples = generic.sliding_samples(scaled, "scaled", window, block=block)
    samples = generic.split_validation(samples, fraction)
    return samples.select("idx", time, "split", "role", "x", "y", "lo", "hi"), stats


def holdout_linear_forecast_csv(
    spark: SparkSession, path: str, time: str = "Date", value: str = "Price", year: int = 2021
) -> DataFrame:
    """Holdout metrics, in scaled and price units, of the 30-lag linear forecaster on one CSV series."""
    samples, _ = prepare_series(generic.read_quotes(spark, path), time, value, year)
    model = generic.fit_linear(samples)
    scored = generic.predict_linear(model, samples)
    return metrics_in_both_units(scored, [])
