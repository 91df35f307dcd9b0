"""Operators over any column names: one series stays distributed and matches the keyed pipeline."""

from __future__ import annotations

import pytest
from conftest import data_dir
from pyspark.sql import functions as F
from seriescast.plans import jobs, single_series


def _one_series(spark):
    daily = jobs._closing(jobs.Tables(spark, data_dir("sf0.001")))
    first = daily.groupBy("source_id", "symbol").count().orderBy(F.desc("count")).first()
    return daily.filter((F.col("source_id") == first.source_id) & (F.col("symbol") == first.symbol))


def _as_csv(spark, series, path):
    # The series rendered the way vendor files print it.
    series.select(
        F.date_format("time", "MM/dd/yyyy").alias("Date"),
        F.when(F.isnan("price"), F.lit("NaN")).otherwise(F.format_number("price", 2)).alias("Price"),
        F.lit("1.00K").alias("Vol."),
        F.lit("0.10%").alias("Change %"),
    ).coalesce(1).write.option("header", True).csv(path)


def test_csv_linear_job_reports_both_units(spark, tmp_path):
    path = str(tmp_path / "csv")
    _as_csv(spark, _one_series(spark), path)
    rows = {r.unit: r for r in single_series.holdout_linear_forecast_csv(spark, path).collect()}
    assert set(rows) == {"scaled", "price"} and rows["scaled"].n == rows["price"].n > 0
    assert rows["scaled"].r2 == pytest.approx(rows["price"].r2, abs=1e-9)
